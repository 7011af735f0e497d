"""Build SQL expressions that parse and validate rows from multiple modules in a single pass."""

from collections import defaultdict
from collections.abc import Callable, Sequence

from crmweave.functions.casts import LiteralFormat, cast_from_string
from crmweave.functions.rules import build_violation_conditions
from crmweave.functions.sql import any_of, case_when, is_in, quoted
from crmweave.modules import COMMON_FIELDS, Field, Module


def raw(column: str) -> str:
    """Return the quoted name of the intermediate column that holds the string value before casting."""
    return quoted(f"raw_{column}")


class UnionLayout:
    """Union schema of multiple modules; ``table_name`` determines which columns apply to a row."""

    def __init__(self, modules: Sequence[Module]):
        tables_by_field = defaultdict(list)
        for module in modules:
            for field in module.own:
                tables_by_field[field].append(module.table)
        self._applies = dict.fromkeys(COMMON_FIELDS, "true")
        self._applies |= {
            field: is_in("table_name", names)
            for field, names in tables_by_field.items()
        }
        self.types = {field.column: field.type for field in self._applies}
        type_conflicts = {
            field.column
            for field in self._applies
            if field.type != self.types[field.column]
        }
        if type_conflicts:
            raise ValueError(
                f"{sorted(type_conflicts)} differ in type between the modules; load them separately"
            )

    @property
    def fields(self) -> list[Field]:
        """The distinct fields across all modules."""
        return list(self._applies)

    def per_column(self, build_expr: Callable[[Field], str]) -> dict[str, str]:
        """Map each column to ``build_expr`` of its field in the row's table, or null if the table has no such field."""
        branches = defaultdict(list)
        for field, table_filter in self._applies.items():
            branches[field.column].append((table_filter, build_expr(field)))
        return {column: case_when(cases) for column, cases in branches.items()}

    def raw_columns(self, read_field: Callable[[Field], str]) -> dict[str, str]:
        """Return expressions for the raw columns, using ``read_field`` to extract each field as a string."""
        return {
            f"raw_{column}": expr
            for column, expr in self.per_column(read_field).items()
        }

    def typed_columns(self, literal_format: LiteralFormat) -> dict[str, str]:
        """Return expressions that cast the raw columns to their target types; failed casts yield null."""
        return {
            column: cast_from_string(raw(column), data_type, literal_format)
            for column, data_type in self.types.items()
        }

    def breaks(
        self, rule: str, field_filter: Callable[[Field], str] = lambda _: "true"
    ) -> str:
        """Return a SQL predicate for rows where a typed field matching ``field_filter`` violates ``rule``.

        ``rule`` is missing_required, too_long or out_of_range.
        """
        checks = (
            (field, build_violation_conditions(field, quoted(field.column)).get(rule))
            for field in self._applies
        )
        return any_of(
            f"{self._applies[field]} AND {field_filter(field)} AND {violation}"
            for field, violation in checks
            if violation
        )

    def unconverted(self, requires_valid_cast: Callable[[str, str], str]) -> str:
        """Return a SQL predicate for rows with a failed cast where ``requires_valid_cast(text, type)`` holds."""
        return any_of(
            f"{requires_valid_cast(raw(column), data_type)} AND {quoted(column)} IS NULL"
            for column, data_type in self.types.items()
            if data_type != "string"
        )
