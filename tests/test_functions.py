"""Test row-level functions against hand-computed examples and, on generated text, brute-force implementations."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crmweave.functions import names, text
from crmweave.functions.casts import (
    EXPORT_FORMAT,
    JSON_FORMAT,
    UPLOAD_FORMAT,
    cast_from_string,
    cast_to_string,
)
from crmweave.functions.headers import sanitize_column_names
from crmweave.functions.json_values import (
    quote_numbers,
    parse_variant,
    merge_json_fields,
)
from crmweave.functions.sql import literal
from crmweave.functions.trigrams import jaccard_similarity, rounded_similarity, trigrams
from crmweave.operators.frames import select_columns
from crmweave.operators.standardize import with_normalized_company_names
from tests.brute_force.names import company_forms
from tests.support.tables import index_by, collect_rows


def evaluate_expression(spark, expression, values):
    """Evaluate a SQL expression over the string column ``value`` and map each input to its result."""
    df = spark.createDataFrame(pa.table({"value": pa.array(list(values), pa.string())}))
    return index_by(select_columns(df, "value", result=expression), "value", "result")


def get_company_name_forms(spark, company_names):
    df = spark.createDataFrame(
        pa.table({"name": pa.array(list(company_names), pa.string())})
    )
    forms_df = with_normalized_company_names(df, "name").selectExpr(
        "*", f"{names.phonetic_key('stripped')} AS phonetic"
    )
    return {row.pop("name"): row for row in collect_rows(forms_df)}


def test_company_name_normalization(spark):
    expected = {
        "NORVIK (PQR1) LIMITED": ("norvik", "norvik", "ltd", "N612"),
        "Smith & Co.": ("smith and", "and smith", "co", "S535"),
        "The Bank of Tymczak Pty Ltd": ("bank tymczak", "bank tymczak", "ltd", "B523"),
        "Tymczak": ("tymczak", "tymczak", "", "T520"),
        "A.B.C. Limited": ("b c", "b c", "ltd", "B200"),
        "Acme L.L.C.": ("acme l l c", "acme c l l", "", "A254"),
        "Co-op Foods": ("op foods", "foods op", "co", "O132"),
        "3Q Company": ("3q", "3q", "co", "Q000"),
        "ООО Ромашка": ("ромашка", "ромашка", "ooo", ""),
        "Ａｃｍｅ Inc": ("acme", "acme", "inc", "A250"),
        "The Company Ltd": ("", "", "ltd", ""),
        None: ("", "", "", ""),
    }
    columns = ("stripped", "canonical", "legal_suffix", "phonetic")
    assert {
        name: tuple(map(forms.get, columns))
        for name, forms in get_company_name_forms(spark, expected).items()
    } == expected


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"aBtd7_ ()&.\t\n＆（）ﬁ²İΣẞё\u0301😀", "ltd", "The"])
        ).map("".join),
        min_size=50,
    )
)
def test_company_name_normalization_matches_brute_force(spark, company_names):
    assert get_company_name_forms(spark, company_names) == {
        name: company_forms(name) for name in company_names
    }


def test_canonicalize_person_name_drops_titles_and_punctuation(spark):
    key = names.canonicalize_person_name(
        "split_part(value, '|', 1)", "split_part(value, '|', 2)"
    )
    expected = {
        "Dr. John|O'Neil": "john oneil",
        "O'Neil|JOHN": "john oneil",
        "Mary-Jane|Lord": "mary-jane",
        "Mr|": "",
    }
    assert evaluate_expression(spark, key, expected) == expected


def test_normalize_phone(spark):
    expected = {
        "+44 20-7123": "+44207123",
        "+44(20)7123": "+44207123",
        "44 20 7123": "44207123",
        "+12345": None,
    }
    assert (
        evaluate_expression(spark, text.normalize_phone("value"), expected) == expected
    )


def test_extract_url_host(spark):
    expected = {
        "HTTPS://me@WWW.Pals.example:8080/a b?to=c.example": "www.pals.example",
        "pals.example/me@c.example": "pals.example",
        "//c.example#top": "c.example",
    }
    assert (
        evaluate_expression(spark, text.extract_url_host("value"), expected) == expected
    )


def test_trigram_similarity(spark):
    similarity = jaccard_similarity(trigrams("value"), trigrams("'word'"))
    expected = {"two words": 4 / 11, "word, word!": 1.0, "?!": 0.0}
    assert evaluate_expression(spark, similarity, expected) == expected


def test_similarity_rounds_half_to_even(spark):
    expected = {"49": 0.612, "51": 0.638, "65": 0.812}
    assert (
        evaluate_expression(
            spark, rounded_similarity("CAST(value AS int)", "80"), expected
        )
        == expected
    )


@pytest.mark.parametrize(
    ("notation", "data_type", "expected"),
    [
        (
            EXPORT_FORMAT,
            "int",
            {"12": 12, "-5": None, "7.0": None, "12\n": None, "2147483648": None},
        ),
        (
            EXPORT_FORMAT,
            "decimal(5,2)",
            {"-1.505": Decimal("-1.51"), "1e2": None, ".5": None, "1000": None},
        ),
        (EXPORT_FORMAT, "boolean", {"yes": True, "0": False, "TRUE": None}),
        (UPLOAD_FORMAT, "boolean", {"TRUE": True, "False": False, "yes": None}),
        (JSON_FORMAT, "int", {"-5": -5, "7.0": 7, "1e2": 100, "7.5": None, " 7": None}),
        (
            JSON_FORMAT,
            "date",
            {"2024-02-29": date(2024, 2, 29), "2025-02-29": None, "2025": None},
        ),
        (
            JSON_FORMAT,
            "timestamp",
            {
                "2025-01-01T05:30+05:30": datetime(2025, 1, 1, tzinfo=UTC),
                "2025-01-01": None,
            },
        ),
    ],
)
def test_cast_from_string_is_strict(spark, notation, data_type, expected):
    assert (
        evaluate_expression(
            spark, cast_from_string("value", data_type, notation), expected
        )
        == expected
    )


def test_timestamps_are_formatted_in_utc(spark):
    expected = {"2025-03-30T03:30:00.000001+02:00": "2025-03-30T01:30:00.000001Z"}
    assert (
        evaluate_expression(
            spark, cast_to_string("CAST(value AS timestamp)", "timestamp"), expected
        )
        == expected
    )


def test_sanitize_column_names(spark):
    header = "Annual Revenue ($)|2024|ID|%|Site-Code|site code|SITE_CODE"
    expected = [
        "annual_revenue",
        "col_2024",
        "id_val",
        "col_",
        "site_code",
        "site_code_2",
        "site_code_3",
    ]
    assert evaluate_expression(
        spark, sanitize_column_names("split(value, '[|]')"), [header]
    ) == {header: expected}


def test_parse_variant_requires_single_complete_json_value(spark):
    # The malformed inputs are synthetic.
    valid = ['{"a":1}', " [] ", "null"]
    malformed = ["502 Bad Gateway", '{"a":1}]', "{}{}", "1,2", '{"a":', "", None]
    parsed = evaluate_expression(
        spark, f"{parse_variant('value')} IS NOT NULL", valid + malformed
    )
    assert parsed == dict.fromkeys(valid, True) | dict.fromkeys(malformed, False)


def test_numbers_are_quoted_only_outside_strings(spark):
    long_text = '\\":1.0,' * 100_000
    expected = {
        f'{{"a":"{long_text}","b":[1.50, -1e3]}}': f'{{"a":"{long_text}","b":["1.50", "-1e3"]}}'
    }
    assert evaluate_expression(spark, quote_numbers("value"), expected) == expected


def test_merge_json_fields_adds_or_overwrites_keys(spark):
    expected = {'{"a":1,"b":[null]}': '{"b":[null],"a":"x"}', None: '{"a":"x"}'}
    assert (
        evaluate_expression(
            spark, merge_json_fields("value", "map('a', 'x')"), expected
        )
        == expected
    )


@pytest.mark.parametrize(
    "value", ["it's", "\\'; --", "${spark.master}", "\\${x}", "a\nb\\", "😀"]
)
def test_literal_escapes_special_characters(spark, value):
    assert evaluate_expression(spark, f"value = {literal(value)}", [value]) == {
        value: True
    }


def test_literal_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        literal(datetime(2025, 1, 1))
