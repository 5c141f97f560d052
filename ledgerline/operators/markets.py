"""Market rules over code lists and US symbol resolution against a quote directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.codes import trim_ws, us_market, us_symbol
from ledgerline.operators.dedupe import latest_per_key

# Market ids of the vendor's US codes (``105.ABCD``): 105 Nasdaq, 106 NYSE,
# 107 NYSE American are main markets; 153 is the pink-sheet (OTC) market.
US_MAIN_MARKET_IDS = ("105", "106", "107")
US_OTC_MARKET_IDS = ("153",)


def keep_stock_code(code: Column) -> Column:
    """Stock-universe rule: a ``.BJ`` code is kept only when it starts with ``920``; other codes pass."""
    c = F.upper(trim_ws(code))
    return (c != "") & (~c.endswith(".BJ") | c.startswith("920"))


def sh_sz_only(code: Column) -> Column:
    """Feeds that serve only the Shanghai and Shenzhen exchanges."""
    c = F.upper(trim_ws(code))
    return c.endswith(".SH") | c.endswith(".SZ")


def us_market_allowed(market_id: Column, include_otc: bool = False) -> Column:
    """US listings on a main market, optionally also on the OTC market."""
    allowed = US_MAIN_MARKET_IDS + (US_OTC_MARKET_IDS if include_otc else ())
    return market_id.isin(*allowed)


def symbol_lookup_key(raw: Column) -> Column:
    """Normalized symbol with ``- . _ /`` removed, so ``BRK.B``, ``BRK/B`` and ``BRK-B`` meet."""
    return F.translate(us_symbol(raw), "-._/", "")


def resolve_symbols(requested: DataFrame, directory: DataFrame) -> DataFrame:
    """Resolve requested US symbols (column ``requested``) against a directory (``em_code``, ``symbol``).

    A request matches a directory row on the full vendor code first, then on
    the symbol lookup key. A request that matches nothing is kept: its symbol
    is the request without any market prefix, and its vendor code is the
    request itself when it looks like one (``105.ABCD``), else ''. One row per
    resolved symbol; where several requests resolve to one symbol, the first
    request in text order wins. Several directory rows sharing a lookup key
    resolve to the smallest vendor code. Both lookups are equi-joins, so the
    directory may be as large as the market.
    """
    req = (requested.select(F.upper(trim_ws(F.col("requested"))).alias("requested"))
           .filter(F.col("requested") != "").distinct())
    d = directory.select(F.upper(trim_ws(F.col("em_code"))).alias("em_code"), "symbol").filter(
        F.col("em_code").isNotNull() & (F.col("em_code") != ""))
    by_code = latest_per_key(d, ["em_code"], [F.col("symbol").asc_nulls_last()]).select(
        F.col("em_code").alias("_c_code"), us_symbol(F.col("symbol")).alias("_c_symbol"))
    keyed = d.withColumn("_k", symbol_lookup_key(F.col("symbol"))).filter(F.col("_k") != "")
    by_key = latest_per_key(keyed, ["_k"], [F.col("em_code").asc()]).select(
        "_k", F.col("em_code").alias("_k_code"), us_symbol(F.col("symbol")).alias("_k_symbol"))
    j = (req.join(by_code, req["requested"] == by_code["_c_code"], "left")
            .withColumn("_k", symbol_lookup_key(F.col("requested")))
            .join(by_key, on="_k", how="left"))
    prefixed = F.when(us_market(F.col("requested")).isNotNull(), F.col("requested"))
    out = j.select(
        "requested",
        F.coalesce("_c_symbol", F.when(F.col("_c_code").isNull(), F.col("_k_symbol")), us_symbol(F.col("requested"))
                   ).alias("symbol"),
        F.coalesce("_c_code", "_k_code", prefixed, F.lit("")).alias("em_code"),
        F.when(F.col("_c_code").isNotNull(), F.lit("em_code")).when(F.col("_k_code").isNotNull(), F.lit("symbol"))
         .otherwise(F.lit("none")).alias("matched_by"),
    )
    return latest_per_key(out, ["symbol"], [F.col("requested").asc()])


def best_listing(metadata: DataFrame, market_col: str = "market", currency_col: str = "currency") -> DataFrame:
    """One metadata row per ``symbol``: a main US market scores 2 and a USD currency 1; the top score wins.

    Ties keep the smallest market, then the smallest name, so the pick is
    stable. ``market`` holds vendor market ids (see ``US_MAIN_MARKET_IDS``).
    """
    cur = F.upper(trim_ws(F.coalesce(F.col(currency_col).cast("string"), F.lit(""))))
    score = (F.when(F.col(market_col).isin(*US_MAIN_MARKET_IDS), F.lit(2)).otherwise(F.lit(0))
             + F.when(cur == "USD", F.lit(1)).otherwise(F.lit(0)))
    ranked = metadata.withColumn("_ll_score", score)
    best = latest_per_key(ranked, ["symbol"], [F.col("_ll_score").desc(), F.col(market_col).asc_nulls_last(),
                                               F.col("name").asc_nulls_last()])
    return best.drop("_ll_score")


def enrich_symbol_master(directory: DataFrame, metadata: DataFrame) -> DataFrame:
    """Active directory symbols joined to their best metadata row.

    ``directory``: symbol, directory_name, directory_exchange, directory_market.
    ``metadata``: symbol, name, exchange, market, currency. The metadata wins
    the name (the directory's when the metadata has none); the directory wins
    exchange and market where it has them; currency defaults to USD. Every
    directory symbol appears once.
    """
    best = best_listing(metadata)
    j = directory.join(best, on="symbol", how="left")

    def blank(c: str) -> Column:
        return F.coalesce(trim_ws(F.col(c)), F.lit("")) == ""
    return j.select(
        "symbol",
        F.when(blank("name"), F.col("directory_name")).otherwise(F.col("name")).alias("name"),
        F.when(blank("directory_exchange"), F.col("exchange")).otherwise(F.col("directory_exchange")).alias("exchange"),
        F.when(blank("directory_market"), F.col("market")).otherwise(F.col("directory_market")).alias("market"),
        F.when(blank("currency"), F.lit("USD")).otherwise(F.col("currency")).alias("currency"),
    )
