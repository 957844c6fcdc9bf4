"""Warehouse standardization rules as column expressions.

Each rule is a pure function of columns, so a silver build is one projection that
Catalyst fuses into a single code-generated stage.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from joblake import defaults as D
from joblake.functions.text import found_terms


def to_whole_number(text: Column) -> Column:
    """Lenient number: numeric text rounded half away from zero, else NULL ('2.5' gives 3)."""
    return text.try_cast("decimal(38,0)").try_cast("bigint")


def parse_day_month_year(text: Column) -> Column:
    """Day/month/four-digit-year date; one or two digits for day and month; else NULL."""
    return F.when(text.rlike(r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"), F.try_to_date(text, "d/M/yyyy"))


def classify_contract(raw: Column, rules=D.CONTRACT_RULES, unknown: str = D.CONTRACT_UNKNOWN) -> Column:
    """First rule whose substring occurs (ignoring case) wins; else the trimmed text; NULL is unknown."""
    low = F.lower(raw)
    expr = None
    for needles, label in rules:
        cond = reduce(or_, [low.contains(n) for n in needles])
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.coalesce(F.trim(raw), F.lit(unknown)))


def flag_remote(raw: Column, yes=D.REMOTE_YES, no=D.REMOTE_NO) -> Column:
    """True / false for known answers compared lower-cased and untrimmed, else NULL."""
    low = F.lower(raw)
    return F.when(low.isin(*yes), F.lit(True)).when(low.isin(*no), F.lit(False))


def experience_min_years(raw: Column) -> Column:
    """Minimum years: the first number when the value holds a year range, 0 for beginners."""
    has_range = raw.rlike(D.EXPERIENCE_RANGE_TEST)
    low = F.lower(raw)
    beginner = reduce(or_, [low.contains(t) for t in D.EXPERIENCE_BEGINNER_TERMS])
    first = to_whole_number(F.regexp_extract(raw, D.EXPERIENCE_FIRST_NUMBER, 1))
    return F.when(has_range, first).when(beginner, F.lit(0).cast("bigint"))


def experience_max_years(raw: Column) -> Column:
    """Maximum years: the end of the first number pair, when the value holds a year range."""
    has_range = raw.rlike(D.EXPERIENCE_RANGE_TEST)
    return F.when(has_range, to_whole_number(F.regexp_extract(raw, D.EXPERIENCE_PAIR_END, 1)))


def flag_tech_job(secteur: Column, titre: Column, description: Column,
                  sector_terms=D.TECH_SECTOR_TERMS, title_terms=D.TECH_TITLE_TERMS,
                  teaser_terms=D.TECH_TEASER_TERMS) -> Column:
    """Warehouse tech flag: any listed substring in sector, title or teaser; never NULL."""
    tests = [F.size(found_terms(col, terms)) > 0
             for col, terms in ((secteur, sector_terms), (titre, title_terms), (description, teaser_terms))]
    return reduce(or_, tests)


def experience_band(min_years: Column, bands=D.EXPERIENCE_BANDS, unknown: str = D.EXPERIENCE_UNKNOWN) -> Column:
    """Label of the band holding the minimum years; NULL is unknown."""
    expr = None
    for low, high, label in bands:
        cond = (min_years >= low) if high is None else min_years.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(unknown))


def extract_salary_text(text: Column, pattern: str = D.SALARY_PATTERN) -> Column:
    """Leftmost salary amount with its unit, as written; NULL when none or no text."""
    return F.regexp_substr(text, F.lit(pattern))
