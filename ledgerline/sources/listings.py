"""US listing files and spot quotes.

Listing responses carry a pipe-delimited file (header line, rows, and a
``File Creation Time`` footer). Each body is split into lines on executors
and each line zipped with its header into a ``map<string,string>``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.casting import named_values
from ledgerline.functions.codes import trim_ws, us_market, us_symbol
from ledgerline.functions.dates import NEW_YORK_TZ, utc_to_zone_ntz, utc_wallclock
from ledgerline.operators.dedupe import latest_per_key
from ledgerline.sources.envelopes import successful, with_request

# Whole words in a security name that mark a non-common listing.
NON_COMMON_WORDS = ("warrant", "warrants", "right", "rights", "unit", "units", "preferred", "pfd", "notes",
                    "debentures")
NON_COMMON_RE = r"(?i)\b(" + "|".join(NON_COMMON_WORDS) + r")\b"
# Parts of a stored security name that mark a non-common listing when prices are requested.
NON_COMMON_PARTS = ("preference", "preferred", "warrant", " rights", " units", "debenture", "when-issued", " dep shs", "% series")
PRIMARY_TIERS = ("Q", "G", "S")
OTHER_EXCHANGES = ("A", "N")
# ACT symbols with these endings are units, warrants, when-issued or rights.
OTHER_DROP_SUFFIXES = (".U", ".W", ".V", ".R")
FOOTER_PREFIX = "File Creation Time"
SOURCE_PRIORITY = ("primary", "fallback")


def listing_records(raw: DataFrame) -> DataFrame:
    """(response_id, listing_file, row_no, header, record) per data line of successful listing responses."""
    r = with_request(successful(raw, "listing"))
    lines = r.select("response_id", F.col("req.file").alias("listing_file"),
                     F.split(F.regexp_replace("body", "\r", ""), "\n").alias("lines"))
    lines = lines.withColumn("header", F.split(F.element_at("lines", 1), r"\|", -1))
    rows = lines.select("response_id", "listing_file", "header",
                        F.posexplode("lines").alias("row_no", "line"))
    rows = rows.filter((F.col("row_no") > 0) & (trim_ws(F.col("line")) != "")
                       & ~F.col("line").startswith(FOOTER_PREFIX))
    record = named_values(F.col("header"), F.split("line", r"\|", -1))
    return rows.select("response_id", "listing_file", "row_no", "header", record.alias("record"))


def ingest_result_sets(raw: DataFrame, declared: Sequence[str] = ("Security Name", "Test Issue", "ETF")) -> DataFrame:
    """Pair each result set's field-name list with its positional rows; a missing declared field fails.

    Returns one row per data line with its fields as a map. The check runs on
    executors: a result set without a declared field raises when read.
    """
    rec = listing_records(raw)
    missing = F.filter(F.array(*[F.lit(f) for f in declared]), lambda f: ~F.array_contains(F.col("header"), f))
    guard = F.when(F.size(missing) > 0, F.raise_error(F.concat(
        F.lit("result set "), F.col("response_id").cast("string"), F.lit(" lacks declared fields: "),
        F.array_join(missing, ","))))
    return rec.select("response_id", "listing_file", "row_no",
                      F.coalesce(guard.cast("map<string,string>"), F.col("record")).alias("record"))


def _field(name: str) -> Column:
    return trim_ws(F.col("record").getItem(name))


def is_non_common(name: Column, symbol: Column) -> Column:
    """Names with whole words for warrants, rights, units, preferreds or notes, or a U-suffixed unit.

    Depositary listings are always kept.
    """
    n = F.coalesce(name, F.lit(""))
    by_word = n.rlike(NON_COMMON_RE)
    unit = symbol.endswith("U") & F.lower(n).contains("unit")
    return ~F.lower(n).contains("depositary") & (by_word | unit)


def is_requested_as_common(name: Column) -> Column:
    """Whether prices are requested for a stored listing of this name.

    Stricter than the rule for loading: parts of words count, and depositary
    shares pass only when they are American. A listing without a name passes.
    """
    n = F.lower(F.coalesce(name, F.lit("")))
    marked = F.exists(F.array(*[F.lit(part) for part in NON_COMMON_PARTS]), n.contains)
    return ~marked & (~n.contains("depositary shares") | n.contains("american depositary shares"))


def read_listing_directory(raw: DataFrame) -> DataFrame:
    """The common-stock directory from the primary and other listing files; primary wins duplicates."""
    rec = listing_records(raw)
    base = rec.filter((F.coalesce(_field("Test Issue"), F.lit("")) != "Y")
                      & (F.coalesce(_field("ETF"), F.lit("")) != "Y"))
    primary = base.filter((F.col("listing_file") == "primary") & (_field("Financial Status") == "N")
                          & _field("Market Category").isin(*PRIMARY_TIERS)).select(
        _field("Symbol").alias("symbol"), _field("Security Name").alias("security_name"),
        F.lit("primary").alias("listing_file"), F.lit(None).cast("string").alias("exchange"), F.lit(1).alias("_rank"), "response_id", "row_no")
    act = _field("ACT Symbol")
    cqs = _field("CQS Symbol")
    other = base.filter((F.col("listing_file") == "other") & _field("Exchange").isin(*OTHER_EXCHANGES))
    other = other.filter(~act.contains("$") & ~F.exists(
        F.array(*[F.lit(s) for s in OTHER_DROP_SUFFIXES]), lambda s: act.endswith(s)))
    other = other.select(
        F.when(F.coalesce(cqs, F.lit("")) != "", cqs).otherwise(act).alias("symbol"),
        _field("Security Name").alias("security_name"), F.lit("other").alias("listing_file"), _field("Exchange").alias("exchange"),
        F.lit(2).alias("_rank"), "response_id", "row_no")
    both = primary.unionByName(other).filter(F.col("symbol").isNotNull() & (F.col("symbol") != ""))
    both = both.filter(~is_non_common(F.col("security_name"), F.col("symbol")))
    best = latest_per_key(both, ["symbol"], [F.col("_rank"), F.col("response_id").desc(), F.col("row_no")])
    return best.select("symbol", "security_name", "listing_file", "exchange")


# --- spot quotes ---------------------------------------------------------

def quote_symbols(quotes: DataFrame) -> DataFrame:
    """Spot quotes with ``raw`` vendor code, ``market`` and normalized ``norm_symbol``."""
    raw = F.coalesce(F.col("em_code"), F.col("symbol"))
    return (quotes.withColumn("snapshot_at", utc_wallclock(quotes, "snapshot_at"))
                  .withColumn("raw", raw)
                  .withColumn("market", us_market(F.col("raw")))
                  .withColumn("norm_symbol", us_symbol(F.col("raw"))))


def filter_common_stock(quotes: DataFrame) -> DataFrame:
    """Distinct (symbol, name) pairs of spot quotes that are not warrants, rights, units, preferreds or notes."""
    q = quote_symbols(quotes).select(F.col("norm_symbol").alias("symbol"), "name").distinct()
    return q.filter(~is_non_common(F.col("name"), F.col("symbol")))


def classify(market: Column, symbol: Column, name: Column) -> Column:
    """First matching rule wins: pink, preferred, warrant, unit, right, fund, else common."""
    n = F.coalesce(name, F.lit(""))
    return (F.when(market == "153", F.lit("pink"))
             .when(symbol.contains("^") | symbol.rlike(r"-P[A-Z]?$"), F.lit("preferred"))
             .when(symbol.endswith("W") & n.rlike(r"(?i)\bwarrants?\b"), F.lit("warrant"))
             .when(symbol.endswith("U") & n.rlike(r"(?i)\bunits?\b"), F.lit("unit"))
             .when(symbol.endswith("R") & n.rlike(r"(?i)\brights?\b"), F.lit("right"))
             .when(n.rlike(r"(?i)\b(etf|etn|fund)\b"), F.lit("fund"))
             .otherwise(F.lit("common")))


def classify_instruments(quotes: DataFrame) -> DataFrame:
    """Instrument class per (market, symbol), using the latest name seen."""
    q = quote_symbols(quotes)
    latest = latest_per_key(q, ["market", "norm_symbol"],
                            [F.col("snapshot_at").desc(), F.col("name").asc_nulls_last()])
    return latest.select("market", F.col("norm_symbol").alias("symbol"),
                         classify(F.col("market"), F.col("norm_symbol"), F.col("name")).alias("instrument_class"))


def prefer_source(quotes: DataFrame, priority: Sequence[str] = SOURCE_PRIORITY) -> DataFrame:
    """Per snapshot, quotes of the highest-priority source that delivered any row.

    An empty success does not fall through: a source with rows is chosen even
    when other sources have more. Within the chosen source one row per
    (snapshot_at, symbol), the greatest last_price winning (null lowest).
    """
    rank = F.array_position(F.array(*[F.lit(p) for p in priority]), F.col("source"))
    q = quote_symbols(quotes).withColumn("_prio", rank).filter(F.col("_prio") > 0)
    chosen = q.groupBy("snapshot_at").agg(F.min("_prio").alias("_prio"))
    picked = q.join(chosen, on=["snapshot_at", "_prio"], how="left_semi")
    best = latest_per_key(picked, ["snapshot_at", "norm_symbol"],
                          [F.col("last_price").desc_nulls_last(), F.col("name").asc_nulls_last()])
    return best.select("snapshot_at", F.col("norm_symbol").alias("symbol"), "source", "last_price", "market")


def versioned_spot(quotes: DataFrame) -> DataFrame:
    """One row per New York snapshot date and symbol; latest snapshot wins, then greatest price."""
    p = prefer_source(quotes).withColumn(
        "snapshot_date", F.to_date(utc_to_zone_ntz(F.col("snapshot_at"), NEW_YORK_TZ)))
    best = latest_per_key(p, ["snapshot_date", "symbol"],
                          [F.col("snapshot_at").desc(), F.col("last_price").desc_nulls_last()])
    return best.select("snapshot_date", "symbol", "market", "last_price", "snapshot_at")
