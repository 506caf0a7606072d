"""Values without whitespace take a fast path that skips trimming and parses to the same results."""

import math
import re
from itertools import product

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from overbank.functions import parsing
from overbank.functions.numeric import finite_or_null
from overbank.functions.text import WHITE_SPACE, name_key, trimmed
from tests.support import create_df

# Synthetic inputs: every short combination of digits, symbols, letters and whitespace.
TEXTS = [
    "".join(chars)
    for length in range(4)
    for chars in product("1.-ed!~é \t\n\xa0\u3000", repeat=length)
]


def apply_to_texts(spark, column_fn, texts) -> dict:
    df = create_df(spark, "text string", [(text,) for text in texts])
    return dict(df.select("text", column_fn("text")).collect())


def test_values_without_whitespace_skip_trimming(spark, monkeypatch):
    for name in ("btrim", "regexp_extract"):
        monkeypatch.setattr(F, name, lambda *_: lit("searched"))
    assert apply_to_texts(spark, name_key, ["Upper_Vale"]) == {
        "Upper_Vale": "upper vale"
    }
    assert apply_to_texts(spark, parsing.parse_number, ["-1.25e1"]) == {
        "-1.25e1": -12.5
    }
    assert (
        str(apply_to_texts(spark, parsing.parse_date, ["2021-08-31"])["2021-08-31"])
        == "2021-08-31"
    )


def test_trims_leading_and_trailing_whitespace(spark):
    assert apply_to_texts(spark, trimmed, [*TEXTS, None]) == {
        text: text.strip(WHITE_SPACE) for text in TEXTS
    } | {None: None}


def test_parse_number_requires_full_match(spark):
    def reference_parse(text):
        return (
            float(text)
            if re.fullmatch(r"\s*-?(1+\.?1*|\.1+)(e-?1+)?\s*", text)
            else None
        )

    assert apply_to_texts(spark, parsing.parse_number, TEXTS) == {
        text: reference_parse(text) for text in TEXTS
    }


def test_non_finite_values_become_null(spark):
    values = (
        lit(value).cast("double")
        for value in (1.5, math.inf, -math.inf, math.nan, None)
    )
    assert tuple(spark.range(1).select(*map(finite_or_null, values)).first()) == (
        1.5,
        None,
        None,
        None,
        None,
    )
