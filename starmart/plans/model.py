"""The star model: the order-line fact and the dimensions it refers to.

Columns a query may group or filter on are resolved to their owner: the fact itself,
the calendar (derived from `date_key`), or one of four dimensions. Only the dimensions
that own a requested column are joined. Customers and reps grow with the data, so the
fact is first aggregated to their key and the dimension joins one row per key;
products and regions are fixed small tables that Spark broadcasts on its own size
check.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import date_from_key, fiscal_year_label, quarter_label
from starmart.functions.rules import blank_minus, divide_or

FACT_OWN = {
    "order_id",
    "date_key",
    "customer_key",
    "product_key",
    "sales_rep_key",
    "region_key",
    "quantity",
    "unit_price",
    "gross_amount",
    "discount_amount",
    "net_amount",
    "cost_amount",
}

# Calendar attributes computed from the fact's date_key.
CALENDAR = {
    "full_date": lambda d: d,
    "year": lambda d: F.year(d).cast("bigint"),
    "month_num": lambda d: F.month(d).cast("bigint"),
    "quarter": quarter_label,
    "fiscal_year": fiscal_year_label,
    "is_weekend": lambda d: F.dayofweek(d).isin(1, 7),
}

# Dimension -> (fact key, dimension key, {model column: dimension column}).
DIMENSIONS = {
    "customer": (
        "customer_key",
        "customer_key",
        {
            "customer_name": "customer_name",
            "industry": "industry",
            "segment": "segment",
            "customer_region_key": "region_key",
            "signup_year": "signup_year",
        },
    ),
    "product": (
        "product_key",
        "product_key",
        {
            "product_name": "product_name",
            "category": "category",
            "subcategory": "subcategory",
            "unit_list_price": "unit_list_price",
        },
    ),
    "region": (
        "region_key",
        "region_key",
        {"continent": "continent", "country": "country", "state_or_province": "state_or_province"},
    ),
    "rep": (
        "sales_rep_key",
        "sales_rep_key",
        {"rep_name": "rep_name", "title": "title", "rep_region_key": "region_key", "hire_year": "hire_year"},
    ),
}
GROWING = {"customer", "rep"}

#: Fact lines that a task sorts to count orders. It bounds the task's memory.
LINES_PER_TASK = 250_000
#: Up to so many tasks, lines go straight to files as they are read. For more, Spark sorts all
#: lines of a split in memory first, which takes far more than sorting a few more lines here.
MOST_TASKS = 200

# Aggregates over order lines, and measures derived from them.
BASE_MEASURES = {
    "net_revenue": "net_amount",
    "gross_revenue": "gross_amount",
    "total_discount": "discount_amount",
    "total_cost": "cost_amount",
}


def _derived(name: str) -> tuple[list[str], Column]:
    if name == "gross_margin":
        return ["net_revenue", "total_cost"], blank_minus("net_revenue", "total_cost")
    if name == "gross_margin_pct":
        return ["net_revenue", "total_cost"], divide_or(blank_minus("net_revenue", "total_cost"), "net_revenue")
    if name == "discount_pct_of_gross":
        return ["total_discount", "gross_revenue"], divide_or("total_discount", "gross_revenue")
    if name == "average_order_value":
        return ["net_revenue", "order_count"], divide_or("net_revenue", "order_count")
    raise KeyError(name)


DERIVED_MEASURES = ["gross_margin", "gross_margin_pct", "discount_pct_of_gross", "average_order_value"]
CORE_MEASURES = [
    "net_revenue",
    "gross_revenue",
    "total_discount",
    "total_cost",
    "gross_margin",
    "gross_margin_pct",
    "discount_pct_of_gross",
    "order_count",
    "average_order_value",
]


@dataclass(frozen=True)
class StarModel:
    fact: DataFrame
    customers: DataFrame | None = None
    products: DataFrame | None = None
    regions: DataFrame | None = None
    reps: DataFrame | None = None
    #: Slicers in force, and the model without any, so that a measure can look past some of them.
    filters: dict[str, list] = field(default_factory=dict)
    whole: StarModel | None = None

    def dimension(self, name: str) -> DataFrame:
        df = {"customer": self.customers, "product": self.products, "region": self.regions, "rep": self.reps}[name]
        if df is None:
            raise ValueError(f"the model has no {name} dimension")
        return df

    def with_fact(self, fact: DataFrame) -> "StarModel":
        return StarModel(fact, self.customers, self.products, self.regions, self.reps)

    def where(self, filters: dict[str, list]) -> "StarModel":
        """The model under dashboard slicers, for any report or measure to run on.

        `filters` maps model columns to allowed values (None allows NULL). A dimension
        filter restricts its dimension and, through it, the fact; lines that match no row
        of a filtered dimension drop out. Dimensions never restrict each other. Measures that
        ignore or replace a slicer still do: they take it off with `lifted`.
        """
        known = {c: [v for v in values if v in filters.get(c, values)] for c, values in self.filters.items()}
        by_owner: dict[str, dict[str, list]] = {}
        for column, values in filters.items():
            by_owner.setdefault(owner(column), {})[column] = values
        fact, dims = self.fact, {}
        for column, values in by_owner.pop("fact", {}).items():
            fact = fact.where(_value_filter(F.col(column), values))
        for column, values in by_owner.pop("calendar", {}).items():
            day = date_from_key(F.col("date_key"))
            fact = fact.where(day.isNotNull() & _value_filter(CALENDAR[column](day), values))
        for name, chosen in by_owner.items():
            fact_key, dim_key, columns = DIMENSIONS[name]
            dims[name] = self.dimension(name)
            for column, values in chosen.items():
                dims[name] = dims[name].where(_value_filter(F.col(columns[column]), values))
            fact = fact.join(dims[name].select(F.col(dim_key).alias(fact_key)), fact_key, "left_semi")
        return StarModel(
            fact.select(*self.fact.columns),
            dims.get("customer", self.customers),
            dims.get("product", self.products),
            dims.get("region", self.regions),
            dims.get("rep", self.reps),
            {**filters, **known},
            self.whole or self,
        )

    def lifted(self, columns: set[str]) -> StarModel:
        """The model without the slicers on `columns`; the others stay."""
        kept = {c: values for c, values in self.filters.items() if c not in columns}
        if len(kept) == len(self.filters):
            return self
        return self.whole.where(kept) if kept else self.whole


def owner(column: str) -> str:
    if column in FACT_OWN:
        return "fact"
    if column in CALENDAR:
        return "calendar"
    for dim, (_, _, cols) in DIMENSIONS.items():
        if column in cols:
            return dim
    raise KeyError(f"unknown model column {column!r}")


def _value_filter(column: Column, values) -> Column:
    values = list(values)
    present = [v for v in values if v is not None]
    cond = column.isin(present) if present else F.lit(False)
    if len(present) < len(values):
        cond = cond | column.isNull()
    return cond


def _dealt_by_order(rows: DataFrame, model: StarModel) -> DataFrame:
    """Rows dealt out by order to as many tasks as the fact needs, `MOST_TASKS` at most, so that none sorts many."""
    lines = (model.whole or model).fact.count()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(min(MOST_TASKS, max(cores, -(-lines // LINES_PER_TASK))), "order_id")


def _first_of_order(columns: list[str], depth: int) -> Column:
    """1 on one line of each order per distinct value of the first `depth` columns, else 0: its sum counts
    distinct orders. One sort by all columns serves every depth.

    Orders have few lines each, so a hash table of order ids on every task that reads lines would hold
    nearly all of them. Lines are sorted by order instead, which needs little memory once they are dealt out.
    """
    in_order = Window.partitionBy("order_id").orderBy("order_id", *columns)
    first = F.row_number().over(in_order) == 1
    for c in columns[:depth]:
        first = first | ~F.lag(c).over(in_order).eqNullSafe(F.col(c))
    return (F.col("order_id").isNotNull() & first).cast("bigint")


def slice_measures(
    model: StarModel,
    measures: list[str],
    by: list[str] = (),
    filters: dict[str, list] | None = None,
    span: tuple[dt.date, dt.date] | None = None,
    require: tuple[str, ...] = (),
) -> DataFrame:
    """Chosen measures for any grouping and dimension filters.

    `filters` maps a model column to its allowed values (None allows NULL); filters on a
    dimension restrict that dimension before the join, so they flow one way, to the fact.
    `span` keeps lines dated on a real day inside the range. `require` names dimensions
    a line must match even when none of their columns is used.
    """
    by = list(by)
    filters = dict(filters or {})
    needed = set(by) | set(filters)
    owners = {c: owner(c) for c in needed}
    dims = sorted({o for o in owners.values() if o in DIMENSIONS} | set(require))

    base = set()
    for m in measures:
        if m in BASE_MEASURES or m in ("order_count", "line_count"):
            base.add(m)
        else:
            base.update(_derived(m)[0])

    lines = model.fact
    calendar_cols = [c for c in needed if owners[c] == "calendar"]
    if span is not None or calendar_cols:
        day = date_from_key(F.col("date_key"))
        if span is not None:
            lo = span[0].year * 10000 + span[0].month * 100 + span[0].day
            hi = span[1].year * 10000 + span[1].month * 100 + span[1].day
            lines = lines.where(F.col("date_key").between(lo, hi))
        lines = lines.withColumn("_day", day).where(F.col("_day").isNotNull())
        for c in calendar_cols:
            lines = lines.withColumn(c, CALENDAR[c](F.col("_day")))
    for c, values in filters.items():
        if owners[c] in ("fact", "calendar"):
            lines = lines.where(_value_filter(F.col(c), values))

    # Eager aggregation: reduce lines to the grain of the join keys before any growing
    # dimension joins. Sums stay additive; distinct orders do not, and need the lines themselves.
    fact_by = [c for c in by if owners[c] in ("fact", "calendar")]
    keys = sorted({DIMENSIONS[d][0] for d in dims})
    grain = list(dict.fromkeys(fact_by + keys))
    partial = [F.sum(BASE_MEASURES[m]).alias(m) for m in sorted(base) if m in BASE_MEASURES]
    if "line_count" in base:
        partial.append(F.count(F.lit(1)).alias("line_count"))
    pre_aggregate = bool(set(dims) & GROWING) and "order_count" not in base
    if pre_aggregate:
        rows = lines.groupBy(*grain).agg(*partial) if partial else lines.select(*grain).distinct()
    else:
        rows = lines

    for d in dims:
        fact_key, dim_key, cols = DIMENSIONS[d]
        wanted = [c for c in cols if c in needed]
        dim = model.dimension(d).select(
            F.col(dim_key).alias(fact_key), *[F.col(cols[c]).alias(c) for c in wanted]
        )
        for c in wanted:
            if c in filters:
                dim = dim.where(_value_filter(F.col(c), filters[c]))
        rows = rows.join(dim, fact_key)

    if "order_count" in base:
        rows = _dealt_by_order(rows, model).withColumn("_first", _first_of_order(by, len(by)))
    final = []
    for m in sorted(base):
        if m in BASE_MEASURES:
            final.append(F.sum(m if pre_aggregate else BASE_MEASURES[m]).alias(m))
        elif m == "line_count":
            final.append((F.sum("line_count") if pre_aggregate else F.count(F.lit(1))).alias("line_count"))
        elif m == "order_count":
            final.append(F.coalesce(F.sum("_first"), F.lit(0)).alias("order_count"))
    grouped = rows.groupBy(*by).agg(*final)
    out = []
    for m in measures:
        if m in BASE_MEASURES:
            out.append(F.col(m).cast("decimal(38,2)").alias(m))
        elif m in ("order_count", "line_count"):
            out.append(F.col(m).cast("bigint").alias(m))
        else:
            expr = _derived(m)[1]
            out.append((expr.cast("decimal(38,2)") if m == "gross_margin" else expr).alias(m))
    return grouped.select(*by, *out)


def star_join(model: StarModel, columns: list[str]) -> DataFrame:
    """Fact rows joined to just the dimensions that own `columns` (calendar columns are
    computed from the date key; lines without a real day drop out when one is asked)."""
    owners = {c: owner(c) for c in columns}
    rows = model.fact
    calendar_cols = [c for c in columns if owners[c] == "calendar"]
    if calendar_cols:
        rows = rows.withColumn("_day", date_from_key(F.col("date_key"))).where(F.col("_day").isNotNull())
        for c in calendar_cols:
            rows = rows.withColumn(c, CALENDAR[c](F.col("_day")))
        rows = rows.drop("_day")
    for d in sorted({o for o in owners.values() if o in DIMENSIONS}):
        fact_key, dim_key, cols = DIMENSIONS[d]
        wanted = [c for c in cols if c in columns]
        dim = model.dimension(d).select(F.col(dim_key).alias(fact_key), *[F.col(cols[c]).alias(c) for c in wanted])
        rows = rows.join(dim, fact_key)
    return rows


def drill_down(
    model: StarModel, levels: list[str], measures: list[str], span: tuple[dt.date, dt.date] | None = None
) -> DataFrame:
    """Measures at every level of a hierarchy (`levels`, top first) with subtotals and a
    grand total; `level` counts the grouped levels. Every level is recomputed from the
    lines, so distinct counts and ratios are exact at each level.

    Lines are first reduced to one row per group of the lowest level, with its sums and,
    for every level, the orders first seen in it; the rollup then expands these few rows.
    """
    owners = {c: owner(c) for c in levels}
    base = set()
    for m in measures:
        base.update([m] if m in BASE_MEASURES or m in ("order_count", "line_count") else _derived(m)[0])
    lines = model.fact
    calendar_cols = [c for c in levels if owners[c] == "calendar"]
    if span is not None or calendar_cols:
        if span is not None:
            lo = span[0].year * 10000 + span[0].month * 100 + span[0].day
            hi = span[1].year * 10000 + span[1].month * 100 + span[1].day
            lines = lines.where(F.col("date_key").between(lo, hi))
        lines = lines.withColumn("_day", date_from_key(F.col("date_key"))).where(F.col("_day").isNotNull())
        for c in calendar_cols:
            lines = lines.withColumn(c, CALENDAR[c](F.col("_day")))
    dims = sorted({o for o in owners.values() if o in DIMENSIONS})
    rows = lines
    for d in dims:
        fact_key, dim_key, cols = DIMENSIONS[d]
        wanted = [c for c in cols if c in levels]
        dim = model.dimension(d).select(F.col(dim_key).alias(fact_key), *[F.col(cols[c]).alias(c) for c in wanted])
        rows = rows.join(dim, fact_key)
    partial = [F.sum(BASE_MEASURES[m]).alias(m) for m in sorted(base) if m in BASE_MEASURES]
    partial.append(F.count(F.lit(1)).alias("line_count"))
    orders = [f"_orders_{depth}" for depth in range(len(levels) + 1)] if "order_count" in base else []
    if orders:
        rows = _dealt_by_order(rows, model)
    rows = rows.withColumns({name: _first_of_order(levels, depth) for depth, name in enumerate(orders)})
    lowest = rows.groupBy(*levels).agg(*partial, *(F.sum(c).alias(c) for c in orders))
    level = (F.lit(len(levels)) - sum(F.grouping(c).cast("int") for c in levels)).cast("int")
    sums = [c for c in lowest.columns if c not in levels]
    rolled = lowest.rollup(*levels).agg(level.alias("level"), *(F.sum(c).alias(c) for c in sums))
    if orders:
        # The empty table has a grand total too, of no orders.
        rolled = rolled.withColumn("order_count", F.coalesce(F.get(F.array(*orders), F.col("level")), F.lit(0)))
    out = []
    for m in measures:
        if m in BASE_MEASURES:
            out.append(F.col(m).cast("decimal(38,2)").alias(m))
        elif m in ("order_count", "line_count"):
            out.append(F.col(m))
        else:
            expr = _derived(m)[1]
            out.append((expr.cast("decimal(38,2)") if m == "gross_margin" else expr).alias(m))
    return rolled.select("level", *levels, *out)
