"""Flatten landed response bodies of many endpoints into typed rows.

Every response has a body ``{"success": .., "data": ..}`` and the request that
asked for it. Each function takes the landed responses and returns rows, one
per business key: of repeats the greatest ``response_id`` wins, and within a
response the later element. Failed responses have no data and give no rows.

Bodies are parsed with declared schemas. Values that vendors send as numbers
or as text are read as text first, so that one odd value is lost alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.casting import named_values, to_double, to_long_truncating
from ledgerline.functions.codes import blank_to_null, canonical_cn_code, trim_ws, us_symbol
from ledgerline.functions.dates import epoch_ms_to_exchange, utc_ntz, yyyymmdd_to_date
from ledgerline.operators.dedupe import latest_per_key

REQUEST = ("date string, symbol string, codes array<string>, index_code string, market string, stock_code string, "
           "code_market string, concept string, concept_code string, concept_name string, benchmark string, etf string, "
           "period string, adjust string, params map<string,string>")


def requests(raw: DataFrame, *kinds: str) -> DataFrame:
    """Responses of these kinds, failed ones included, with their request as ``req``."""
    return raw.filter(F.col("kind").isin(*kinds)).withColumn("req", F.from_json("request_json", REQUEST))


def answers(raw: DataFrame, data: str, *kinds: str) -> DataFrame:
    """Successful responses of these kinds: ``response_id, kind, req, data`` of the declared type."""
    body = F.from_json("body", f"data {data}")
    return requests(raw, *kinds).filter("success").select("response_id", "kind", "req", body["data"].alias("data"))


def elements(df: DataFrame, items: Column | str, name: str, at: str = "at", keep: Sequence[str] = ()) -> DataFrame:
    """One row per non-null element, with its place in the list."""
    return df.select("response_id", "kind", "req", *keep, F.posexplode(items).alias(at, name)).filter(F.col(name).isNotNull())


def latest(rows: DataFrame, key: Sequence[str], *places: str) -> DataFrame:
    """One row per key: the greatest response, then the last place in it."""
    order = [F.col("response_id").desc(), *(F.col(place).desc() for place in places or ("at",))]
    return latest_per_key(rows, list(key), order).drop("response_id", *(places or ("at",)))


def text(value: Column | str) -> Column:
    """Trimmed text; blank becomes null."""
    return blank_to_null(trim_ws(F.col(value) if isinstance(value, str) else value))


def day(value: Column | str) -> Column:
    """A date written ``yyyy-MM-dd`` at the start of a text."""
    return F.substring(value, 1, 10).try_cast("date")


def number(value: Column, kind: str) -> Column:
    """A number sent as such or as text; whole numbers may carry a decimal point."""
    return to_double(value) if kind == "double" else to_long_truncating(value)


# --- exchange feeds ----------------------------------------------------------------

def flatten_level2(raw: DataFrame) -> DataFrame:
    """Orders and trades; the sequence number keeps events of one millisecond apart."""
    kinds = {"time_ms": "bigint", "price": "double", "volume": "bigint", "entrust_no": "bigint", "entrust_direction": "bigint",
             "amount": "double", "trade_index": "bigint", "buy_no": "bigint", "sell_no": "bigint", "trade_flag": "bigint"}
    event = f"array<struct<{', '.join(f'{name}: string' for name in kinds)}>>"
    data = f"struct<items: array<struct<symbol: string, orders: {event}, transactions: {event}>>>"
    items = elements(answers(raw, data, "orders", "transactions"), "data.items", "item", "item_at")
    order = F.col("kind") == "orders"
    events = elements(items, F.when(order, F.col("item.orders")).otherwise(F.col("item.transactions")), "e",
                      keep=["item_at", "item"])
    events = events.withColumn("e", F.struct(*[number(F.col(f"e.{name}"), kind).alias(name) for name, kind in kinds.items()]))
    trade_only = {c: F.when(~order, F.col(f"e.{c}")).alias(c) for c in ("amount", "buy_no", "sell_no", "trade_flag")}
    rows = events.select(
        F.when(order, "order").otherwise("trade").alias("event_kind"),
        F.coalesce(canonical_cn_code(F.col("item.symbol")), canonical_cn_code(F.col("req.symbol"))).alias("code"),
        epoch_ms_to_exchange(F.col("e.time_ms")).alias("event_time"),
        F.when(order, F.col("e.entrust_no")).otherwise(F.col("e.trade_index")).alias("sequence_no"),
        "e.price", "e.volume", trade_only["amount"], trade_only["buy_no"], trade_only["sell_no"],
        F.when(order, F.col("e.entrust_direction")).alias("entrust_direction"), trade_only["trade_flag"],
        "response_id", "item_at", "at")
    return latest(rows, ["event_kind", "code", "event_time", "sequence_no"], "item_at", "at")


# Attribute fields with a column of their own: name, column and type.
ATTRIBUTES = (
    ("InstrumentID", "instrument_id", "string"), ("InstrumentName", "instrument_name", "string"),
    ("PreClose", "pre_close", "double"), ("PriceTick", "price_tick", "double"),
    ("VolumeMultiple", "volume_multiple", "bigint"), ("OpenDate", "open_date", "date"),
    ("IsTrading", "is_trading", "boolean"), ("stock", "is_stock", "boolean"), ("etf", "is_etf", "boolean"),
    ("index", "is_index", "boolean"),
)


def flatten_attributes(raw: DataFrame) -> DataFrame:
    """Instrument attributes per set and code; ``others`` holds the fields without a column as a text map."""
    one = answers(raw, "struct<symbol: string, fields: map<string,string>, type: map<string,string>>",
                  "instrument", "instrument_type")
    single = one.select("response_id", "kind", F.coalesce(canonical_cn_code(F.col("data.symbol")), canonical_cn_code(F.col("req.symbol"))).alias("code"),
                        F.when(F.col("kind") == "instrument", F.col("data.fields")).otherwise(F.col("data.type")).alias("found"),
                        F.lit(0).alias("at"))
    many = answers(raw, "map<string, map<string,string>>", "instrument_detail").select(
        "response_id", "kind", F.posexplode("data").alias("at", "symbol", "found")).filter("found IS NOT NULL")
    rows = single.unionByName(many.withColumn("code", canonical_cn_code(F.col("symbol"))).drop("symbol"))
    best = latest(rows.withColumnRenamed("kind", "attribute_set"), ["attribute_set", "code"])

    def column(field: str, name: str, kind: str) -> Column:
        value = F.try_element_at("found", F.lit(field))
        if kind in ("double", "bigint"):
            return number(value, kind).alias(name)
        return (yyyymmdd_to_date(value) if kind == "date" else value.try_cast(kind)).alias(name)

    named = [field for field, _, _ in ATTRIBUTES]
    return best.select("attribute_set", "code", *[column(*a) for a in ATTRIBUTES],
                       F.map_filter("found", lambda k, _: ~k.isin(named)).alias("others"))


def flatten_index_weights(raw: DataFrame) -> DataFrame:
    data = "struct<index_code: string, components: array<struct<symbol: string, weight: double>>>"
    members = elements(answers(raw, data, "index_weight"), "data.components", "m", keep=["data"])
    rows = members.select(F.coalesce(text("data.index_code"), text("req.index_code")).alias("index_code"),
                          canonical_cn_code(F.col("m.symbol")).alias("code"), "m.weight", "response_id", "at")
    return latest(rows, ["index_code", "code"])


def _baskets(raw: DataFrame) -> DataFrame:
    header = "struct<TRADING_DAY: string, CREATION_REDEMPTION_UNIT: string, NAV: string, CASH_COMPONENT: string>"
    record = ("struct<UNDERLYING_SYMBOL: string, UNDERLYING_SECURITY_ID: string, COMPONENT_SHARE: string, "
              "SUBSTITUTE_FLAG: string, PREMIUM_RATIO: string>")
    return answers(raw, f"struct<info: map<string, {header}>, constituents: map<string, array<{record}>>>", "etf_basket")


def basket_headers(raw: DataFrame) -> DataFrame:
    """One row per ETF and trading day."""
    rows = _baskets(raw).select("response_id", F.posexplode("data.info").alias("at", "etf", "h")).filter("h IS NOT NULL").select(
        text("etf").alias("etf_code"), yyyymmdd_to_date(F.col("h.TRADING_DAY")).alias("trading_day"),
        to_double(F.col("h.CREATION_REDEMPTION_UNIT")).alias("creation_unit"), to_double(F.col("h.NAV")).alias("nav"),
        to_double(F.col("h.CASH_COMPONENT")).alias("cash_component"), "response_id", "at")
    return latest(rows, ["etf_code", "trading_day"])


def basket_constituents(raw: DataFrame) -> DataFrame:
    """Constituents of ETF baskets, each with the trading day of its basket's header."""
    lists = _baskets(raw).select("response_id", "kind", "req", F.col("data.info").alias("info"),
                                 F.posexplode("data.constituents").alias("list_at", "etf", "records"))
    # Either map may write the code with spaces.
    own = F.filter(F.map_entries("info"), lambda header: text(header["key"]).eqNullSafe(text("etf")) & header["value"].isNotNull())
    rows = elements(lists, "records", "c", keep=["info", "list_at", "etf"]).select(
        text("etf").alias("etf_code"),
        yyyymmdd_to_date(F.try_element_at(own, F.lit(-1))["value"]["TRADING_DAY"]).alias("trading_day"),
        text("c.UNDERLYING_SYMBOL").alias("underlying_symbol"), text("c.UNDERLYING_SECURITY_ID").alias("underlying_security_id"),
        to_double(F.col("c.COMPONENT_SHARE")).alias("component_share"), text("c.SUBSTITUTE_FLAG").alias("substitute_flag"),
        to_double(F.col("c.PREMIUM_RATIO")).alias("premium_ratio"), "response_id", "list_at", "at")
    return latest(rows, ["etf_code", "trading_day", "underlying_symbol"], "list_at", "at")


def ingest_keyed_frames(raw: DataFrame) -> DataFrame:
    """Records listed under a code or bond term, which names them unless they name a code themselves."""
    data = "map<string, array<map<string,string>>>"
    lists = answers(raw, data, "margin", "yield").select(
        "response_id", "kind", "req", F.posexplode("data").alias("list_at", "name", "records"))
    margin = F.col("kind") == "margin"

    def field(name: str) -> Column:
        return F.try_element_at("r", F.lit(name))

    own = F.when(margin, F.coalesce(text(field("MARKET_CODE")), text(field("market_code"))))
    rows = elements(lists, "records", "r", keep=["list_at", "name"]).select(
        F.col("kind").alias("feed"), F.coalesce(own, text("name")).alias("code"), day(field("TRADE_DATE")).alias("trade_date"),
        to_double(F.when(margin, field("BORROW_MONEY_BALANCE")).otherwise(field("YIELD"))).alias("value"),
        "response_id", "list_at", "at")
    return latest(rows, ["feed", "code", "trade_date"], "list_at", "at")


def flatten_reference_lists(raw: DataFrame) -> DataFrame:
    """Calendars, holidays, dividend factors, main contracts, new listings and session hours as (owner, item) rows."""

    def listed(kind: str, data: str, items: str, owner: Column, item: Column, value: Column | None = None) -> DataFrame:
        found = elements(answers(raw, data, kind), items, "x", keep=["data"])
        return found.select("response_id", "at", F.col("kind").alias("list_kind"), owner.alias("owner"), item.alias("item"),
                            (F.lit(None) if value is None else value).cast("double").alias("value"))

    def either(own: str, asked: str, clean=text) -> Column:
        return F.coalesce(clean(F.col(own)), clean(F.col(asked)))

    x = F.col("x")
    stock = canonical_cn_code
    parts = [
        listed("calendar", "struct<market: string, dates: array<string>>", "data.dates", either("data.market", "req.market"), x),
        listed("holidays", "array<string>", "data", F.lit(""), x),
        listed("dividend_factors", "struct<stock_code: string, items: array<struct<time: string, dr: double>>>", "data.items",
               either("data.stock_code", "req.stock_code", stock), x["time"], x["dr"]),
        listed("ipo", "struct<items: array<struct<securityCode: string, market: string, publishPrice: double>>>", "data.items",
               text("x.market"), x["securityCode"], x["publishPrice"]),
    ]
    contract = answers(raw, "struct<code_market: string, main_contract: string>", "main_contract").withColumn(
        "list", F.array("data.main_contract"))
    hours = answers(raw, "struct<symbol: string, trade_times: array<array<string>>>", "trade_times").withColumn(
        "list", F.transform("data.trade_times", lambda t: F.concat_ws("-", F.slice(t, 1, 2))))
    # Only an owner's latest response counts for these, also when it is empty.
    for rows, owner in ((contract, either("data.code_market", "req.code_market")),
                        (hours, either("data.symbol", "req.symbol", stock))):
        newest = latest_per_key(rows.select("response_id", F.col("kind").alias("list_kind"), owner.alias("owner"), "list"),
                                ["owner"], [F.col("response_id").desc()])
        parts.append(newest.select("response_id", "list_kind", F.posexplode("list").alias("at", "item"), "owner",
                                   F.lit(None).cast("double").alias("value")))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    rows = rows.filter(text("item").isNotNull())
    return latest(rows, ["list_kind", "owner", "item"]).select("list_kind", "owner", "item", "value")


# --- concept boards ------------------------------------------------------------------

KLINE = ("open", "close", "high", "low", "volume", "amount", "amplitude", "change_pct", "change", "turnover_rate")


def packed_bars(raw: DataFrame) -> DataFrame:
    """Daily bars of concept boards, sent as comma-packed text with the close before high and low."""
    lines = elements(answers(raw, "struct<code: string, klines: array<string>>", "packed_bars"), "data.klines", "line", keep=["data"])
    parts = F.split("line", ",")
    rows = lines.select(
        F.upper(text("data.code")).alias("concept_code"), F.col("req.period").alias("period"),
        F.coalesce(trim_ws(F.col("req.adjust")), F.lit("")).alias("adjust"), day(F.get(parts, F.lit(0))).alias("trade_date"),
        *[to_double(F.get(parts, F.lit(n + 1))).alias(name) for n, name in enumerate(KLINE)], "response_id", "at")
    return latest(rows, ["concept_code", "period", "adjust", "trade_date"]).select(
        "concept_code", "period", "adjust", "trade_date", "open", "high", "low", "close", *KLINE[4:])


def concept_members(raw: DataFrame) -> DataFrame:
    """Constituents of concept boards, ranked by arrival across the pages of a response."""
    member = "struct<f12: string, f14: string, f2: string, f3: string, f5: string>"
    found = answers(raw, f"struct<pages: array<struct<diff: array<{member}>>>>", "packed_members")
    members = F.filter(F.flatten(F.filter(F.transform("data.pages", lambda p: p["diff"]), lambda d: d.isNotNull())),
                       lambda m: m.isNotNull())
    rows = elements(found, members, "m").select(
        day("req.date").alias("snapshot_date"), F.col("req.concept_code").alias("concept_code"), F.col("m.f12").alias("security_code"),
        (F.col("at") + 1).cast("bigint").alias("rank"), F.col("m.f14").alias("security_name"),
        to_double(F.col("m.f2")).alias("last_price"), to_double(F.col("m.f3")).alias("change_pct"),
        to_double(F.col("m.f5")).alias("volume"), "response_id", "at")
    return latest(rows, ["snapshot_date", "concept_code", "security_code"])


def resolve_concepts(raw: DataFrame) -> DataFrame:
    """Boards as users asked for them, matched to the newest directory by code, then by name, in any case."""
    asked = requests(raw, "packed_bars", "packed_members").select(text("req.concept").alias("requested")).filter(
        "requested IS NOT NULL").distinct()
    directories = answers(raw, "array<struct<concept_code: string, concept_name: string>>", "concepts")
    newest = directories.groupBy().agg(F.max_by(F.struct("data"), "response_id").alias("newest"))
    boards = newest.select(F.posexplode("newest.data").alias("at", "b")).select(
        "at", text("b.concept_code").alias("concept_code"), text("b.concept_name").alias("concept_name")).dropna()
    names = boards.select(F.inline(F.array(
        F.struct(F.lower("concept_code").alias("name"), F.lit(1).alias("by_code"), "at", "concept_code", "concept_name"),
        F.struct(F.lower("concept_name").alias("name"), F.lit(0).alias("by_code"), "at", "concept_code", "concept_name"))))
    best = latest_per_key(names, ["name"], [F.col("by_code").desc(), F.col("at").desc()])
    return asked.join(best, F.lower("requested") == best["name"], "left").select("requested", "concept_code", "concept_name")


# --- US companies -----------------------------------------------------------------------

def concept_holdings(raw: DataFrame) -> DataFrame:
    """Members of investment themes: the top holdings of the themes' ETFs, each ETF's first mention counting."""
    found = answers(raw, "array<map<string,string>>", "top_holdings")
    rows = elements(found, "data", "h").select(
        day("req.date").alias("snapshot_date"), F.col("req.concept_code").alias("concept_code"), us_symbol(F.col("req.etf")).alias("etf_symbol"),
        blank_to_null(us_symbol(F.try_element_at("h", F.lit("Symbol")))).alias("symbol"), F.col("req.concept_name").alias("concept_name"),
        F.try_element_at("h", F.lit("Name")).alias("holding_name"),
        to_double(F.try_element_at("h", F.lit("Holding Percent"))).alias("weight"), "response_id", (-F.col("at")).alias("at"))
    return latest(rows.filter("symbol IS NOT NULL"), ["snapshot_date", "concept_code", "etf_symbol", "symbol"])


def theme_benchmarks(raw: DataFrame) -> DataFrame:
    """The distinct (theme, benchmark ETF) pairs that were asked for."""
    return requests(raw, "top_holdings").select(
        F.col("req.concept_code").alias("group_code"), us_symbol(F.col("req.benchmark")).alias("benchmark_symbol")).distinct()


def industries(raw: DataFrame) -> DataFrame:
    """Securities with a sector, industry group or industry, by snapshot date."""
    data = "array<struct<symbol: string, exchange: string, sector: string, industry_group: string, industry: string>>"
    rows = elements(answers(raw, data, "us_master"), "data", "s").select(
        day("req.date").alias("snapshot_date"), text("s.sector").alias("sector"), text("s.industry").alias("industry"),
        blank_to_null(us_symbol(F.col("s.symbol"))).alias("symbol"), text("s.industry_group").alias("industry_group"),
        text("s.exchange").alias("exchange"), "response_id", "at")
    kept = rows.filter("symbol IS NOT NULL AND coalesce(sector, industry_group, industry) IS NOT NULL")
    return latest(kept, ["snapshot_date", "sector", "industry", "symbol"])


def _company(rows: DataFrame, items: Column | str, keep: Sequence[str] = ()) -> DataFrame:
    """Elements about the requested company as text maps ``x``."""
    return elements(rows, items, "x", keep=keep).withColumns({
        "snapshot_date": day("req.date"), "symbol": us_symbol(F.col("req.symbol"))})


def _x(name: str) -> Column:
    return F.try_element_at("x", F.lit(name))


def normalize_holders(raw: DataFrame) -> DataFrame:
    found = answers(raw, "struct<institution: array<map<string,string>>, mutual_fund: array<map<string,string>>>", "holders")
    parts = [_company(found, f"data.{kind}").withColumn("holder_type", F.lit(kind)) for kind in ("institution", "mutual_fund")]
    rows = parts[0].unionByName(parts[1]).select(
        "snapshot_date", "symbol", "holder_type", text(_x("Holder")).alias("holder"), day(_x("Date Reported")).alias("report_date"),
        to_double(_x("Shares")).alias("shares"), to_double(_x("Value")).alias("value"), to_double(_x("pctHeld")).alias("percent_held"),
        "response_id", "at").filter("holder IS NOT NULL")
    return latest(rows, ["snapshot_date", "symbol", "holder_type", "holder"])


def unpivot_estimates(raw: DataFrame) -> DataFrame:
    """Analyst estimates and price targets as (dataset, horizon, metric, value) rows."""
    sets = answers(raw, "map<string,string>", "estimates").select(
        "response_id", "kind", "req", F.posexplode("data").alias("set_at", "dataset", "sent")).filter("sent IS NOT NULL")
    targets = F.col("dataset") == "price_targets"
    records = F.when(targets, F.array(F.from_json("sent", "map<string,string>"))).otherwise(
        F.from_json("sent", "array<map<string,string>>"))
    rows = _company(sets, records, ["set_at", "dataset"])
    horizon = F.when(targets, F.lit("current")).otherwise(F.coalesce(text(_x("period")), F.lit("current")))
    values = rows.select("snapshot_date", "symbol", "dataset", horizon.alias("horizon"), "response_id", "at",
                         F.posexplode("x").alias("field_at", "field", "sent")).filter(
        (F.col("dataset") == "price_targets") | (F.col("field") != "period"))
    metric = F.trim(F.regexp_replace(F.lower("field"), "[^a-z0-9]+", "_"), F.lit("_"))
    long = values.select("snapshot_date", "symbol", "dataset", "horizon", metric.alias("metric"), to_double(F.col("sent")).alias("value"),
                         "response_id", "at", "field_at").filter("value IS NOT NULL")
    return latest(long, ["snapshot_date", "symbol", "dataset", "horizon", "metric"], "at", "field_at")


def earnings(raw: DataFrame) -> DataFrame:
    """Earnings dates in UTC, so that one event written in two zones is one row."""
    rows = _company(answers(raw, "array<map<string,string>>", "earnings"), "data")
    time = utc_ntz(_x("Earnings Date").try_cast("timestamp"))
    events = rows.select("symbol", time.alias("event_time"), to_double(_x("EPS Estimate")).alias("eps_estimate"),
                         to_double(_x("Reported EPS")).alias("reported_eps"), "response_id", "at").filter("event_time IS NOT NULL")
    return latest(events, ["symbol", "event_time"])


def insider_trades(raw: DataFrame) -> DataFrame:
    rows = _company(answers(raw, "array<map<string,string>>", "insiders"), "data").select(
        "symbol", day(_x("Start Date")).alias("start_date"), text(_x("Insider")).alias("insider"),
        F.coalesce(trim_ws(_x("Transaction")), F.lit("")).alias("transaction"), to_double(_x("Shares")).alias("shares"),
        to_double(_x("Value")).alias("value"), "response_id", "at").filter("start_date IS NOT NULL AND insider IS NOT NULL")
    return latest(rows, ["symbol", "start_date", "insider", "transaction", "shares"])


def profile_items(raw: DataFrame) -> DataFrame:
    """Profile rows of item and value; some responses leave the two columns unnamed."""
    found = answers(raw, "array<map<string,string>>", "profile").withColumn(
        "named", F.exists("data", lambda x: F.map_contains_key(x, "item")))
    values = F.map_values("x")
    rows = _company(found, "data", ["named"]).select(
        "snapshot_date", "symbol", text(F.when(F.col("named"), _x("item")).otherwise(F.get(values, F.lit(0)))).alias("item"),
        F.coalesce(trim_ws(F.when(F.col("named"), _x("value")).otherwise(F.get(values, F.lit(1)))), F.lit("")).alias("value"),
        "response_id", "at").filter("item IS NOT NULL")
    return latest(rows, ["snapshot_date", "symbol", "item"])


# --- rows with blank keys ---------------------------------------------------------------------

KEY_DEFAULTS = {"ts_code": None, "trade_date": None, "asset": "E", "freq": "D", "adj": ""}


def fill_business_keys(raw: DataFrame) -> DataFrame:
    """Rows with their business key completed from the request and defaults, and whether they can be stored.

    ``outcome`` is 'valid' with a whole key, 'placeholder' for a row that only
    repeats what was asked, else 'rejected'. Every row stays.
    """
    found = answers(raw, "struct<fields: array<string>, items: array<array<string>>>", "keyed_rows")
    rows = found.select("response_id", F.col("req.params").alias("asked"), F.col("data.fields").alias("fields"),
                        F.posexplode("data.items").alias("row_no", "items"))
    sent = named_values(F.col("fields"), F.col("items"))
    rows = rows.withColumn("sent", F.map_filter(sent, lambda _, value: text(value).isNotNull()))

    def part(name: str) -> Column:
        return F.coalesce(text(F.try_element_at("sent", F.lit(name))), text(F.try_element_at("asked", F.lit(name))),
                          F.lit(KEY_DEFAULTS[name]))

    whole = part("ts_code").isNotNull() & part("trade_date").isNotNull()
    echo = F.forall(F.map_keys("sent"), lambda k: F.coalesce(F.array_contains(F.map_keys("asked"), k), F.lit(False)))
    return rows.select("response_id", "row_no", *[part(name).alias(name) for name in KEY_DEFAULTS],
                       to_double(F.try_element_at("sent", F.lit("close"))).alias("close"),
                       F.when(whole, "valid").when(echo, "placeholder").otherwise("rejected").alias("outcome"))
