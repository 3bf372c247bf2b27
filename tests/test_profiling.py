import math

from tallyband.operators import lookup_coverage, profile_columns, spelling_variants
from tests.compare import assert_rows


def test_profile_treats_signed_zeros_as_equal_and_nan_as_missing(table):
    df = table(
        "x double, `a.b` string, tags array<string>",
        (0.0, "", ["a, b"]),
        (-0.0, "N/A", ["a", "b"]),
        (math.nan, "n/a", None),
        (None, None, None),
    )
    assert_rows(
        profile_columns(df),
        [("x", 4, 2, 1, 2), ("a.b", 4, 1, 3, 1), ("tags", 4, 2, 2, 1)],
    )


def test_profile_of_empty_table_has_zero_counts(table):
    assert_rows(
        profile_columns(table("a int, b string")),
        [("a", 0, 0, 0, 0), ("b", 0, 0, 0, 0)],
    )


def test_lookup_coverage_reports_every_key_status(table):
    facts = table("k int", (1,), (1,), (2,), (3,), (None,))
    lookup = table(
        "k int, label string",
        (1, "a"),
        (3, "a"),
        (3, "b"),
        (4, "a"),
        (4, None),
        (5, None),
        (None, "c"),
    )
    expected = [
        ("1", 2, 1, 1, "ok"),
        ("2", 1, 0, 0, "unmapped"),
        ("3", 1, 2, 2, "conflicting"),
        ("4", 0, 2, 1, "repeated"),
        ("5", 0, 1, 0, "unused"),
        (None, 1, 1, 1, "ok"),
    ]
    assert_rows(lookup_coverage(facts, lookup, "k", "label"), expected)


def test_spelling_variants_differ_only_in_surrounding_spaces_case_and_unicode_form(
    table,
):
    labels = [
        "Öst",
        "Öst",
        "O\u0308st",
        " öst ",
        "\tÖst",
        "b",
        "B",
        "",
        " ",
        "alone",
        None,
    ]
    expected = [
        ("Öst", 2, "Öst"),
        ("O\u0308st", 1, "Öst"),
        (" öst ", 1, "Öst"),
        ("b", 1, "B"),
        ("B", 1, "B"),
        ("", 1, ""),
        (" ", 1, ""),
    ]
    assert_rows(
        spelling_variants(
            table("label string", *((label,) for label in labels)), "label"
        ),
        expected,
    )
