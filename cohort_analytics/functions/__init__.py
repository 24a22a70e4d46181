"""``Column -> Column`` building blocks used by every job."""

from cohort_analytics.functions.missing import (
    MISSING_TEXT,
    MISSING_TOKENS,
    fill_missing_text,
    is_missing,
    normalize_missing,
    null_if_missing,
)
from cohort_analytics.functions.numeric import (
    INTEGRAL_PATTERN,
    NUMBER_PATTERN,
    integral_value,
    is_integral,
    parse_count,
    parse_rate,
)
from cohort_analytics.functions.terms import (
    TERM_PATTERN,
    is_counting_registration,
    regular_seq,
    regular_seq_to_label,
    seq_to_label,
    term_label,
    term_season,
    term_seq,
    term_year,
)
from cohort_analytics.functions.text import (
    DISCIPLINE_RULES,
    classify_keywords,
    concat_name,
    extract_state_token,
    extract_zip,
    first_non_blank,
    normalize_key,
    normalize_text,
    strip,
    zero_pad,
)

__all__ = [
    "DISCIPLINE_RULES", "INTEGRAL_PATTERN", "MISSING_TEXT", "MISSING_TOKENS",
    "NUMBER_PATTERN", "TERM_PATTERN", "classify_keywords", "concat_name",
    "extract_state_token", "extract_zip", "fill_missing_text", "first_non_blank",
    "integral_value", "is_counting_registration", "is_integral", "is_missing",
    "normalize_key", "normalize_missing", "normalize_text", "null_if_missing",
    "parse_count", "parse_rate", "regular_seq",
    "regular_seq_to_label", "seq_to_label", "strip", "term_label", "term_season",
    "term_seq", "term_year", "zero_pad",
]
