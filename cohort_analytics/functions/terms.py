"""Academic term labels.

Raw term text comes in many spellings ('Fall 2025', 'FALL 2025',
'Fall2025 ').  A term parses when, trimmed and ignoring case, it is Spring,
Summer or Fall, optional blanks, then a four-digit year.  Parsed terms get a
canonical label ('Fall 2025') and integer positions that order them:

* ``term_seq``: Spring Y < Summer Y < Fall Y < Spring Y+1 (all seasons).
* ``regular_seq``: Spring Y < Fall Y < Spring Y+1 (regular terms only);
  NULL for Summer unless ``summer_as_fall`` maps it to the following Fall.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohort_analytics.functions.text import strip

TERM_PATTERN = r"(?i)^\s*(spring|summer|fall)\s*([0-9]{4})\s*$"


def term_season(c: Column) -> Column:
    """'Spring', 'Summer' or 'Fall'; NULL when the text does not parse."""
    raw = F.regexp_extract(c, TERM_PATTERN, 1)
    return F.when(raw != "", F.initcap(F.lower(raw)))


def term_year(c: Column) -> Column:
    """The four-digit year as an int; NULL when the text does not parse."""
    raw = F.regexp_extract(c, TERM_PATTERN, 2)
    return F.when(raw != "", raw.cast("int"))


def term_label(c: Column) -> Column:
    """Canonical 'Fall 2025' label; NULL when the text does not parse."""
    season = term_season(c)
    return F.when(season.isNotNull(), F.concat(season, F.lit(" "), term_year(c).cast("string")))


def _season_pos(season: Column) -> Column:
    return (
        F.when(season == "Spring", 0).when(season == "Summer", 1).when(season == "Fall", 2)
    )


def term_seq(c: Column) -> Column:
    """Orders every parsed term: year * 3 + season position."""
    return term_year(c) * 3 + _season_pos(term_season(c))


def regular_seq(c: Column, summer_as_fall: bool = False) -> Column:
    """Orders regular terms: year * 2 + (0 Spring, 1 Fall).

    Summer is NULL, or the following Fall when ``summer_as_fall``.
    """
    season = term_season(c)
    year = term_year(c)
    pos = F.when(season == "Spring", 0).when(season == "Fall", 1)
    if summer_as_fall:
        pos = pos.when(season == "Summer", 1)
    return year * 2 + pos


def seq_to_label(seq: Column) -> Column:
    """Label of a ``term_seq`` position."""
    season = F.element_at(F.array(F.lit("Spring"), F.lit("Summer"), F.lit("Fall")),
                          (seq % 3 + 1).cast("int"))
    return F.concat(season, F.lit(" "), F.floor(seq / 3).cast("string"))


def regular_seq_to_label(seq: Column) -> Column:
    """Label of a ``regular_seq`` position."""
    season = F.when(seq % 2 == 0, F.lit("Spring")).otherwise(F.lit("Fall"))
    return F.concat(season, F.lit(" "), F.floor(seq / 2).cast("string"))


def is_counting_registration(flag: Column) -> Column:
    """A registration counts when its flag, trimmed and upper-cased, is 'Y'."""
    return F.upper(strip(flag)) == "Y"
