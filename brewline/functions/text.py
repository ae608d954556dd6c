"""Column functions that normalise codes, flags and names."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from brewline.functions import vocab
from brewline.functions.parsing import ColumnOrName, _col


def clean_text(c: ColumnOrName, upper: bool = False) -> Column:
    """Trims spaces (tabs stay); optionally upper-cases."""
    t = F.trim(_col(c))
    return F.upper(t) if upper else t


def blank_to_null(c: ColumnOrName) -> Column:
    """Trimmed upper case, with a blank text becoming NULL."""
    return F.nullif(F.upper(F.trim(_col(c))), F.lit(""))


def pad_key(c: ColumnOrName, width: int = vocab.MATERIAL_KEY_WIDTH) -> Column:
    """Trims and left-pads with zeros to ``width``; longer keys are never cut."""
    t = F.trim(_col(c))
    return F.when(F.length(t) >= width, t).otherwise(F.lpad(t, width, "0"))


def normalize_currency(c: ColumnOrName, aliases: Iterable[str] = vocab.RUPEE_ALIASES,
                       code: str = vocab.RUPEE_CODE) -> Column:
    """Any alias of the home currency becomes its code; others trimmed upper case."""
    u = F.upper(F.trim(_col(c)))
    return F.when(u.isin(list(aliases)), F.lit(code)).otherwise(u)


def _literal_map(mapping: Mapping[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def standardize(c: ColumnOrName, synonyms: Mapping[str, str] = vocab.REGION_SYNONYMS) -> Column:
    """Maps a spelling (matched after trim and upper case) to its standard name.

    Unmatched values are trimmed and keep their case; NULL stays NULL.
    """
    t = F.trim(_col(c))
    return F.coalesce(F.try_element_at(_literal_map(synonyms), F.upper(t)), t)


def is_standard_spelling(c: ColumnOrName, synonyms: Mapping[str, str] = vocab.REGION_SYNONYMS) -> Column:
    """True when :func:`standardize` recognises the value, NULL for NULL."""
    t = F.upper(F.trim(_col(c)))
    return F.when(t.isNotNull(), t.isin(list(synonyms)))


def parse_bool(c: ColumnOrName, true_tokens: Sequence[str] = vocab.TRUE_TOKENS,
               false_tokens: Sequence[str] = vocab.FALSE_TOKENS) -> Column:
    """Yes/no spellings in any case and padding to a boolean; anything else NULL."""
    u = F.upper(F.trim(_col(c)))
    return F.when(u.isin(list(true_tokens)), F.lit(True)).when(u.isin(list(false_tokens)), F.lit(False))


def active_flag(deletion_flag: ColumnOrName) -> Column:
    """True when the deletion flag is NULL or blank; any other mark means inactive."""
    return F.coalesce(F.trim(_col(deletion_flag)), F.lit("")) == F.lit("")


def classify(rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """Label of the first rule whose condition holds, else ``default``."""
    out = None
    for cond, label in rules:
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def orphan_reason(customer_id: ColumnOrName) -> Column:
    """Why an invoice line's customer did not resolve to an outlet."""
    c = _col(customer_id)
    return classify(
        [
            (c.isNull(), vocab.NULL_CUSTOMER_REASON),
            (c == vocab.PLACEHOLDER_CUSTOMER, vocab.PLACEHOLDER_CUSTOMER_REASON),
            (c == vocab.INVALID_CUSTOMER, vocab.INVALID_CUSTOMER_REASON),
        ],
        vocab.MISSING_CUSTOMER_REASON,
    )
