"""Candidate generation for matching external rows to stored people by blocking on distinctive values.

Stored rows with identical values form one *profile*. A value shared by a large fraction of the profiles
is treated as a placeholder, and only yields candidates when another field also matches exactly or fuzzily.
Matches on two fields always count, regardless of block size; their pairs are generated with a tiled join.

A *crowd* is an oversized block of two placeholders whose combination also exceeds the placeholder threshold,
such as an all-zero phone number with the company "Unknown". Its profiles are considered unrelated unless more
fields match, so an external row is compared with the crowd as a whole rather than with each profile.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame

from crmweave.functions.names import canonicalize_company_name, canonicalize_person_name
from crmweave.functions.sql import (
    all_of,
    array_of,
    join_identifiers,
    literal,
    struct_of,
)
from crmweave.functions.text import email_key, normalize_phone
from crmweave.operators.frames import aggregate, with_columns, select_columns, union_all
from crmweave.operators.keyed import lookup, with_group_aggregates
from crmweave.operators.pairing import TILE_ROWS, join_blocks
from crmweave.operators.similarity import find_similar_pairs
from crmweave.sources.storage import materialize

MATCH_FIELDS = ("email", "phone", "name", "company")

# Values of these fields are a fuzzy match if their trigram similarity exceeds the threshold.
FUZZY_MATCH_FIELDS = ("name", "company")
SIMILARITY_THRESHOLD = 0.5

# In a small table every value has a large share, so a placeholder's frequency must also exceed
# this multiple of the median frequency.
_PLACEHOLDER_RATIO = 25

# Candidates must share a blocking key: one or two match fields, or one field plus the first or last name.
_NAME_PARTS = ("first_name", "last_name")
_BLOCKING_KEYS = (
    *(fields for size in (1, 2) for fields in combinations(MATCH_FIELDS, size)),
    *(
        (field, part)
        for field in MATCH_FIELDS
        if field != "name"
        for part in _NAME_PARTS
    ),
)


def normalize_people(
    people: DataFrame, email_expr: str, company_expr: str
) -> DataFrame:
    """Return each person's ``id`` with normalized ``MATCH_FIELDS`` and name parts. Empty values become null."""
    return materialize(
        select_columns(
            people,
            "id",
            email=email_key(email_expr),
            phone=f"replace({normalize_phone('phone')}, '+')",
            name=f"nullif({canonicalize_person_name('first_name', 'last_name')}, '')",
            company=f"nullif({canonicalize_company_name(company_expr)}, '')",
            **{
                part: f"nullif({canonicalize_person_name(part, 'NULL')}, '')"
                for part in _NAME_PARTS
            },
        )
    )


def with_profile_ids(people: DataFrame) -> DataFrame:
    """Add ``profile_id`` (lowest id) and ``equal_rows`` (row count) for each group of rows with identical values."""
    keyed = with_columns(
        people, profile=f"struct({join_identifiers([*MATCH_FIELDS, *_NAME_PARTS])})"
    )
    return with_group_aggregates(
        keyed, ["profile"], "id", profile_id="min(id)", equal_rows="count(*)"
    ).drop("profile")


def _explode_blocking_keys(people: DataFrame) -> DataFrame:
    """Return one row per person and blocking key whose ``fields`` are all non-null.

    For single-field keys, ``spelled`` is the value to fuzzy match on if the key is a placeholder.
    """
    blocks_expr = array_of(
        struct_of(
            block=f"IF({all_of(f'{name} IS NOT NULL' for name in fields)}, xxhash64({key_index}, {join_identifiers(fields)}), NULL)",
            fields=array_of(map(literal, fields)),
            spelled=(
                "NULL"
                if len(fields) > 1
                else "company" if fields == ("name",) else "name"
            ),
        )
        for key_index, fields in enumerate(_BLOCKING_KEYS)
    )
    return people.selectExpr("id", f"inline({blocks_expr})").filter("block IS NOT NULL")


@dataclass(frozen=True)
class Blocks:
    """Blocking keys of external rows and stored profiles, with each block's profile count in ``holders``.

    A single-field value shared by more than ``placeholder_above`` profiles is a placeholder.
    """

    outside: DataFrame
    stored: DataFrame
    placeholder_above: int

    @classmethod
    def of(
        cls, external: DataFrame, profiles: DataFrame, placeholder_share: float
    ) -> "Blocks":
        """Build the blocks for both sides, dropping those that contain no stored profile."""
        stored = materialize(
            with_group_aggregates(
                _explode_blocking_keys(profiles), ["block"], "id", holders="count(*)"
            )
        )
        value_counts = select_columns(
            stored.filter("size(fields) = 1"), "block", "holders"
        ).distinct()
        (median,) = select_columns(
            value_counts, median="coalesce(percentile(holders, 0.5), 1)"
        ).first()
        placeholder_threshold = int(
            max(placeholder_share * profiles.count(), _PLACEHOLDER_RATIO * median)
        )
        block_sizes = select_columns(stored, "block", "holders").distinct()
        return cls(
            materialize(
                lookup(
                    _explode_blocking_keys(external), block_sizes, ["block"], "inner"
                )
            ),
            stored,
            placeholder_threshold,
        )

    @property
    def _is_placeholder(self) -> str:
        return f"(size(fields) = 1 AND holders > {self.placeholder_above:d})"

    @property
    def _is_crowd(self) -> str:
        has_name_field = (
            f"arrays_overlap(fields, {array_of(map(literal, ('name', *_NAME_PARTS)))})"
        )
        return f"(size(fields) = 2 AND NOT {has_name_field} AND holders > {self.placeholder_above:d})"

    @property
    def _is_unpaired(self) -> str:
        return f"({self._is_placeholder} OR {self._is_crowd})"

    def _spelled_alike(self) -> tuple[DataFrame, DataFrame]:
        """Return external and stored sub-blocks that pair rows with the same placeholder and similar ``spelled`` values."""
        needs_fuzzy_match = f"{self._is_placeholder} AND spelled IS NOT NULL"
        sides = (self.outside, self.stored)
        external, stored = (
            select_columns(side.filter(needs_fuzzy_match), "id", "block", "spelled")
            for side in sides
        )
        variants = union_all([external, stored]).drop("id").distinct()
        similar_pairs = find_similar_pairs(
            variants, "spelled", SIMILARITY_THRESHOLD, ["block"]
        ).selectExpr(
            "a.block",
            "stack(2, a.spelled, b.spelled, b.spelled, a.spelled) AS (spelled, other)",
        )
        external_blocks = select_columns(
            lookup(external, similar_pairs, ["block", "spelled"], "inner"),
            "id",
            block="xxhash64(block, other)",
        )
        return materialize(external_blocks), select_columns(
            stored, "id", block="xxhash64(block, spelled)"
        )

    def candidates(self, tile_rows: int = TILE_ROWS) -> DataFrame:
        """Return the distinct pairs of external ``id`` and profile ``match_id`` that match on more than placeholders."""
        external_blocks, stored_blocks = (
            union_all(
                [
                    select_columns(
                        side.filter(f"NOT {self._is_unpaired}"), "id", "block"
                    ),
                    fuzzy_blocks,
                ]
            )
            for side, fuzzy_blocks in zip(
                (self.outside, self.stored), self._spelled_alike()
            )
        )
        return select_columns(
            join_blocks(external_blocks, stored_blocks, "true", tile_rows),
            id="l.id",
            match_id="r.id",
        ).distinct()

    def crowds(self) -> DataFrame:
        """Return one row per external ``id`` and ``crowd`` it belongs to, with the block's ``fields`` and ``holders``."""
        return select_columns(
            self.outside.filter(self._is_crowd),
            "id",
            "fields",
            "holders",
            crowd="block",
        )

    def ambiguous(self, candidates: DataFrame) -> DataFrame:
        """Return external rows with a placeholder but no candidate, with the rarest placeholder's ``fields`` and ``holders``."""
        placeholders = self.outside.filter(self._is_placeholder)
        smallest_blocks = aggregate(
            placeholders, ["id"], narrowest="min(struct(holders, fields))"
        )
        return smallest_blocks.selectExpr("id", "narrowest.*").join(
            select_columns(candidates, "id").distinct(), "id", "left_anti"
        )

    def placeholder_holders(self) -> DataFrame:
        """Return one row per external ``id`` or stored ``profile_id`` and each ``placeholder`` it has in a ``field``.

        Crowds are reported as placeholders, with their two field names joined by ``+``.
        """
        placeholder_exprs = {"placeholder": "block", "field": "array_join(fields, '+')"}
        return union_all(
            select_columns(
                side.filter(self._is_unpaired), **placeholder_exprs, **{id_column: "id"}
            )
            for id_column, side in (("id", self.outside), ("profile_id", self.stored))
        )
