"""The leaked player-count file: CSV lines parsed in the JVM, cleaned and de-duplicated.

A line is split with one regular expression that understands RFC 4180 quoting (fields
optionally in double quotes, a doubled quote inside quotes is one quote).  A line is a
record only if the fields cover it completely, so unbalanced quotes never produce a
record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from salelift.functions import parse_count, whole_number

# One field: a quoted field with doubled quotes inside, or an unquoted field that does
# not start with a quote.  Repeats are possessive: a long line takes no more stack than a short one.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|(?:[^,"][^,]*+)?'
_RECORD = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*+$"
_FIELDS = rf',({_FIELD})'

#: Header field names of the player-count file.
HEADER = ["Title", "Players Estimate", "App ID"]


def csv_fields(line) -> F.Column:
    """The fields of one CSV line as an array of text, unquoted; null if the line is malformed."""
    # Matching on ',' + line makes every match consume a comma, so empty fields are kept.
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELDS), 1)
    unquoted = F.transform(raw, lambda f: F.when(
        f.startswith('"'), F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"')).otherwise(f))
    return F.when(line.rlike(_RECORD), unquoted)


def parsed_player_lines(lines: DataFrame) -> DataFrame:
    """Three-field records with the estimate's separators removed, header and blank lines skipped.

    Columns: line_no, title (as parsed, white space kept), players, app_id (null when not
    a whole number).
    """
    fields = csv_fields(F.col("line"))
    recs = lines.select("line_no", fields.alias("f"))
    field = lambda i: F.try_element_at(F.col("f"), F.lit(i + 1))
    is_header = ((F.lower(F.trim(field(0))) == HEADER[0].lower())
                 & (F.lower(F.trim(field(1))) == HEADER[1].lower())
                 & (F.lower(F.trim(field(2))) == HEADER[2].lower()))
    three = recs.filter((F.size("f") == 3) & ~F.coalesce(is_header, F.lit(False)))
    return three.select("line_no", field(0).alias("title"),
                        parse_count(field(1)).alias("players"),
                        whole_number(field(2)).alias("app_id"))


def clean_player_counts(lines: DataFrame) -> DataFrame:
    """Distinct cleaned records (title, players, app_id); one id can still occur twice."""
    return parsed_player_lines(lines).select("title", "players", "app_id").distinct()


def latest_player_counts(lines: DataFrame) -> DataFrame:
    """Per game, the record on the last line (greatest line_no) with an id and an estimate."""
    recs = parsed_player_lines(lines).filter(F.col("app_id").isNotNull() & F.col("players").isNotNull())
    last = F.max_by(F.struct("title", "players"), F.col("line_no")).alias("r")
    return recs.groupBy("app_id").agg(last).select("app_id", "r.title", "r.players")
