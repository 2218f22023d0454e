"""Text fields of statements and messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words shown for a yes/no flag in statements: flag 1 shows YES_TEXT, anything else NO_TEXT.
YES_TEXT = "Sim"
NO_TEXT = "Não"

# HTML entities for the five characters escaped in messages, ampersand first.
HTML_ENTITIES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;"))


def display_name(name: Column) -> Column:
    """Lower-case a name, then capitalise each space-separated word."""
    return F.initcap(F.lower(name))


def first_name(full_name: Column) -> Column:
    """Text before the first space."""
    return F.substring_index(full_name, " ", 1)


def normalised_name(name: Column) -> Column:
    """Trimmed, single-spaced, upper-case name."""
    return F.upper(F.regexp_replace(F.trim(name), " +", " "))


def yes_no(flag: Column) -> Column:
    """The yes text when the flag is 1, the no text otherwise (NULL included)."""
    return F.when(flag == 1, F.lit(YES_TEXT)).otherwise(F.lit(NO_TEXT))


def money_text(amount: Column) -> Column:
    """Two decimals, no grouping: 137.5 -> '137.50'."""
    return amount.cast("decimal(18,2)").cast("string")


def date_text(day: Column) -> Column:
    """Day/month/year text of a date, as shown in statements."""
    return F.date_format(day, "dd/MM/yyyy")


def iso_date(day: Column) -> Column:
    """ISO (year-month-day) text of a date."""
    return F.date_format(day, "yyyy-MM-dd")


def deeplink(base_url: str, vehicle: Column, day: Column, worker_id: Column) -> Column:
    """Link to the worker's day in the bonus app."""
    return F.concat(F.lit(base_url), F.lit("?type="), vehicle, F.lit("&secao=1&data="), iso_date(day),
                    F.lit("&usuario="), worker_id.cast("string"))


def html_escape(text: Column) -> Column:
    """Escape the five HTML-special characters of a text."""
    for raw, entity in HTML_ENTITIES:
        text = F.replace(text, F.lit(raw), F.lit(entity))
    return text
