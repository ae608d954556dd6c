"""Property tests: the column functions agree with plain-Python statements of their rules on generated text."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from brewline.functions import normalize_currency, pad_key, parse_bool, parse_eu_decimal, standardize
from brewline.functions import vocab

SETTINGS = settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# text built from the characters that matter to each rule, plus spaces and tabs
number_text = st.text(alphabet="0123456789.,- ", min_size=0, max_size=12)
key_text = st.text(alphabet="0123456789 \tA", min_size=0, max_size=22)
flag_text = st.sampled_from(["yes", "Y", " true ", "1", "0", "No", "n", "FALSE", "maybe", "", "  ", "2", "?", "Yes "])
region_text = st.one_of(st.sampled_from(sorted(vocab.REGION_SYNONYMS)).map(lambda s: f"  {s.lower()} "),
                        st.text(alphabet="abcXYZ -.", max_size=10))


def _apply(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def _eu_decimal(text: str | None, scale: int) -> Decimal | None:
    if text is None:
        return None
    plain = text.replace(".", "").replace(",", ".").strip(" ")
    if not plain or any(ch not in "0123456789.-+" for ch in plain) or plain.count(".") > 1 \
            or "-" in plain[1:] or plain in ("-", "+", ".", "-.", "+."):
        return None
    try:
        value = Decimal(plain).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal(10) ** (15 - scale) else None


@SETTINGS
@given(st.lists(number_text, min_size=1, max_size=20))
def test_eu_decimal_matches_the_rule(spark, values):
    got = _apply(spark, values, lambda c: parse_eu_decimal(c, 15, 2))
    assert got == [_eu_decimal(v, 2) for v in values]


@SETTINGS
@given(st.lists(key_text, min_size=1, max_size=20))
def test_pad_key_matches_the_rule(spark, values):
    def rule(v):
        t = v.strip(" ")
        return t if len(t) >= 18 else t.rjust(18, "0")
    assert _apply(spark, values, pad_key) == [rule(v) for v in values]


@SETTINGS
@given(st.lists(flag_text, min_size=1, max_size=14))
def test_parse_bool_matches_the_rule(spark, values):
    def rule(v):
        u = v.strip(" ").upper()
        return True if u in vocab.TRUE_TOKENS else False if u in vocab.FALSE_TOKENS else None
    assert _apply(spark, values, parse_bool) == [rule(v) for v in values]


@SETTINGS
@given(st.lists(region_text, min_size=1, max_size=14))
def test_standardize_matches_the_rule(spark, values):
    def rule(v):
        t = v.strip(" ")
        return vocab.REGION_SYNONYMS.get(t.upper(), t)
    assert _apply(spark, values, standardize) == [rule(v) for v in values]


@SETTINGS
@given(st.lists(st.sampled_from(["lkr", " LKR ", "Rs.", "rs.", " RS. ", "usd", "Usd ", "", "EUR"]), min_size=1, max_size=9))
def test_currency_matches_the_rule(spark, values):
    def rule(v):
        u = v.strip(" ").upper()
        return "LKR" if u in vocab.RUPEE_ALIASES else u
    assert _apply(spark, values, normalize_currency) == [rule(v) for v in values]
