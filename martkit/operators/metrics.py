"""Declared metrics and a fan-out-safe evaluator.

A :class:`Metric` is an aggregate (``sum``, ``average``, ``count``,
``count_distinct``) of one column of one model.  :func:`metric_query`
evaluates any metrics by any dimensions, reaching other models through the
declared :class:`Join` graph:

* across a many-to-one join the dimension's attributes are attached with a
  left join, so a fact row is counted once per matching dimension row, as a
  SQL join would;
* across a one-to-many join the owning model's rows would repeat, so its
  rows are first reduced to distinct (groups, primary key, metric inputs)
  and only then aggregated: each owning row counts once per group.

Metrics of different owning models are computed separately and combined by
grouping their union on the group columns, which keeps NULL groups together
and needs no cross join even without dimensions.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.functions import exact_mean, time_grain

KINDS = ("sum", "average", "count", "count_distinct")


@dataclass(frozen=True)
class Metric:
    name: str
    model: str
    column: str | None
    kind: str

    def aggregate(self, col: Column) -> Column:
        if self.kind == "sum":
            return F.sum(col)
        if self.kind == "average":
            return exact_mean(col)
        if self.kind == "count":
            return F.count(col if self.column else F.lit(1))
        if self.kind == "count_distinct":
            return F.count_distinct(col)
        raise ValueError(f"unknown metric kind {self.kind!r}; expected one of {KINDS}")


@dataclass(frozen=True)
class Join:
    """A declared relationship from ``model`` to ``to`` on equal columns."""

    model: str
    to: str
    on: tuple[str, str]
    cardinality: str  # "many_to_one", "one_to_many" or "many_to_many"

    def reversed(self) -> "Join":
        flip = "_".join(reversed(self.cardinality.split("_")))
        return Join(self.to, self.model, (self.on[1], self.on[0]), flip)


@dataclass(frozen=True)
class Dim:
    """A grouping column ``model.column``, optionally truncated to a time
    grain or transformed, and named ``alias`` in the output."""

    ref: str
    grain: str | None = None
    alias: str | None = None
    transform: Callable[[Column], Column] | None = None
    kind: str = "date"

    @property
    def model(self) -> str:
        return self.ref.split(".", 1)[0]

    @property
    def column(self) -> str:
        return self.ref.split(".", 1)[1]

    @property
    def name(self) -> str:
        return self.alias or self.column


def _m(model: str, column: str | None, *pairs: tuple[str, str]) -> list[Metric]:
    return [Metric(name, model, column, kind) for name, kind in pairs]


def _sum_avg(model: str, column: str, total: str, mean: str) -> list[Metric]:
    return _m(model, column, (total, "sum"), (mean, "average"))


# The metric catalogue: 60 metrics, names scoped by model.
CATALOG: tuple[Metric, ...] = (
    *_m("stg_orders", "order_id", ("total_order_count", "count_distinct")),
    *_m("stg_orders", "subtotal", ("total_sales", "sum")),
    *_sum_avg("product_supply_costs", "total_supply_cost", "total_supply_cost_sum", "avg_supply_cost"),
    *_m("dim_locations", "tax_rate", ("avg_tax_rate", "average")),
    *_sum_avg("dim_products", "product_price", "total_product_price", "avg_product_price"),
    *_sum_avg("dim_products", "supply_cost", "total_supply_cost", "avg_supply_cost"),
    *_sum_avg("dim_products", "profit_per_unit", "total_profit_per_unit", "avg_profit_per_unit"),
    *_m("dim_products", "profit_margin_percent", ("avg_profit_margin", "average")),
    *_sum_avg("fct_order_items", "unit_price", "total_unit_price", "avg_unit_price"),
    *_sum_avg("fct_order_items", "unit_supply_cost", "total_unit_supply_cost", "avg_unit_supply_cost"),
    *_sum_avg("fct_order_items", "revenue_per_item", "total_revenue", "avg_revenue_per_item"),
    *_sum_avg("fct_order_items", "cost_per_item", "total_cost", "avg_cost_per_item"),
    *_sum_avg("fct_order_items", "profit_per_item", "total_profit", "avg_profit_per_item"),
    *_m("fct_order_items", "profit_margin_percent", ("avg_profit_margin", "average")),
    *_sum_avg("fct_orders", "order_total_revenue", "total_revenue", "avg_order_revenue"),
    *_sum_avg("fct_orders", "order_subtotal", "total_subtotal", "avg_subtotal"),
    *_sum_avg("fct_orders", "order_tax", "total_tax", "avg_tax"),
    *_sum_avg("fct_orders", "item_count", "total_items", "avg_items_per_order"),
    *_m("fct_orders", None, ("total_orders", "count")),
    *_sum_avg("fct_orders", "calculated_revenue", "total_calculated_revenue", "avg_calculated_revenue"),
    *_sum_avg("fct_orders", "total_supply_cost", "total_supply_cost_sum", "avg_supply_cost"),
    *_sum_avg("fct_orders", "total_profit", "total_profit_sum", "avg_profit"),
    *_m("fct_orders", "profit_margin_percent", ("avg_profit_margin", "average")),
    *_m("fct_orders", "avg_item_profit_margin_percent", ("avg_item_profit_margin", "average")),
    *_sum_avg("daily_spend", "usage", "total_usage", "avg_usage"),
    *_sum_avg(
        "daily_spend", "usage_net_cloud_services",
        "total_usage_net_cloud_services", "avg_usage_net_cloud_services",
    ),
    *_sum_avg("daily_spend", "spend", "total_spend", "avg_spend"),
    *_sum_avg(
        "daily_spend", "spend_net_cloud_services",
        "total_spend_net_cloud_services", "avg_spend_net_cloud_services",
    ),
    *_m("daily_spend", "usage_rate", ("avg_usage_rate", "average")),
    *_sum_avg("tool_queries", "total_elapsed_time", "total_elapsed_time_sum", "avg_elapsed_time"),
    *_sum_avg("tool_queries", "bytes_scanned", "total_bytes_scanned", "avg_bytes_scanned"),
    *_sum_avg(
        "tool_queries", "credits_used_cloud_services",
        "total_credits_used_cloud_services", "avg_credits_used_cloud_services",
    ),
    *_m("base_table_access", "_unique_id", ("count_unique_id", "count_distinct")),
    *_m("direct_table_access", "_unique_id", ("count_unique_id", "count_distinct")),
    *_m("credit_rates", "credits_per_hour", ("avg_credits_per_hour", "average")),
    *_m("credit_rates", "credits_per_minute", ("avg_credits_per_minute", "average")),
    *_m("credit_rates", "credits_per_second", ("avg_credits_per_second", "average")),
)

# Declared relationships between the star-schema models.
JOINS: tuple[Join, ...] = (
    Join("fct_order_items", "dim_customers", ("customer_sk", "customer_sk"), "many_to_one"),
    Join("fct_order_items", "dim_locations", ("location_sk", "location_sk"), "many_to_one"),
    Join("fct_order_items", "dim_products", ("product_sk", "product_sk"), "many_to_one"),
    Join("fct_orders", "dim_customers", ("customer_sk", "customer_sk"), "many_to_one"),
    Join("fct_orders", "dim_locations", ("location_sk", "location_sk"), "many_to_one"),
    # An order sent again has several rows, so neither side is unique.
    Join("fct_orders", "fct_order_items", ("order_id", "order_id"), "many_to_many"),
)

def find_metric(ref: str, catalog: Sequence[Metric] = CATALOG) -> Metric:
    """Look up ``model.metric`` in the catalogue."""
    model, name = ref.split(".", 1)
    for m in catalog:
        if m.model == model and m.name == name:
            return m
    raise KeyError(f"no metric {name!r} on model {model!r}")


def _path(start: str, goal: str, joins: Sequence[Join]) -> list[Join]:
    """Shortest chain of declared joins (either direction) from start to goal."""
    edges: dict[str, list[Join]] = {}
    for j in joins:
        edges.setdefault(j.model, []).append(j)
        edges.setdefault(j.to, []).append(j.reversed())
    seen, queue = {start}, deque([(start, [])])
    while queue:
        node, path = queue.popleft()
        if node == goal:
            return path
        for j in edges.get(node, []):
            if j.to not in seen:
                seen.add(j.to)
                queue.append((j.to, path + [j]))
    raise ValueError(f"model {goal!r} is not reachable from {start!r} through declared joins")


def _attached(
    owner: str, models: Mapping[str, DataFrame], needed: dict[str, set[str]], joins: Sequence[Join]
) -> DataFrame:
    """The owner's rows with needed attributes of other models attached, in
    columns named ``<model>__<column>``."""
    steps: dict[str, tuple[int, Join]] = {}
    cols: dict[str, set[str]] = {}
    for target, target_cols in needed.items():
        if target == owner:
            continue
        path = _path(owner, target, joins)
        for depth, step in enumerate(path):
            steps[step.to] = (depth, step)
            want = cols.setdefault(step.to, set())
            want.add(step.on[1])
            if step.to == target:
                want.update(target_cols)
            if depth + 1 < len(path):
                want.add(path[depth + 1].on[0])
    frame = models[owner]
    for model, (_, step) in sorted(steps.items(), key=lambda kv: kv[1][0]):
        right = models[model].select(*[F.col(c).alias(f"{model}__{c}") for c in sorted(cols[model])])
        left_col = step.on[0] if step.model == owner else f"{step.model}__{step.on[0]}"
        frame = frame.join(right, F.col(left_col) == F.col(f"{model}__{step.on[1]}"), "left")
    return frame


def _grouped_rows(
    owner: str,
    models: Mapping[str, DataFrame],
    dims: Sequence[Dim],
    where: Sequence[tuple[str, str, object]],
    joins: Sequence[Join],
) -> DataFrame:
    """The owner's filtered rows, each once for every group it belongs to, with
    the group columns attached.

    Attributes behind a join that can match several rows are reduced to the
    distinct groups of each join key before the join.  So an owning row never
    counts twice in a group, whatever else is asked for.
    """
    wanted = [(d.model, d.column, d, None) for d in dims]
    wanted += [(*ref.split(".", 1), None, (ref, op, value)) for ref, op, value in where]
    behind: dict[Join, list] = {}
    near = []
    for item in wanted:
        path = _path(owner, item[0], joins) if item[0] != owner else []
        many = next((k for k, step in enumerate(path) if step.cardinality in ("one_to_many", "many_to_many")), None)
        if many is None:
            near.append(item)
        elif many:
            raise ValueError(f"{item[0]!r} is reached from {owner!r} over more than one join before rows multiply")
        else:
            behind.setdefault(path[0], []).append(item)

    def selected(start: str, items: list, keep: list[Column]) -> DataFrame:
        needed: dict[str, set[str]] = {}
        for model, column, *_ in items:
            needed.setdefault(model, set()).add(column)
        frame = _attached(start, models, needed, joins)
        for model, column, _, condition in items:
            if condition is not None:
                frame = frame.where(_OPERATORS[condition[1]](_resolve(start, model, column), condition[2]))
        return frame.select(*keep, *[_dim_column(start, d) for _, _, d, _ in items if d is not None])

    inputs = [F.col(c).alias(f"_in_{c}") for c in models[owner].columns]
    frame = selected(owner, near, inputs)
    for n, (join, items) in enumerate(behind.items()):
        groups = selected(join.to, items, [F.col(join.on[1]).alias(f"_key_{n}")]).distinct()
        filtered = any(condition is not None for *_, condition in items)
        frame = frame.join(groups, F.col(f"_in_{join.on[0]}") == F.col(f"_key_{n}"), "inner" if filtered else "left")
    return frame


_OPERATORS = {
    "=": lambda c, v: c == F.lit(v), "!=": lambda c, v: c != F.lit(v), "<": lambda c, v: c < F.lit(v),
    "<=": lambda c, v: c <= F.lit(v), ">": lambda c, v: c > F.lit(v), ">=": lambda c, v: c >= F.lit(v),
    "in": lambda c, v: c.isin(list(v)),
}


def _resolve(owner: str, ref_model: str, column: str) -> Column:
    return F.col(column) if ref_model == owner else F.col(f"{ref_model}__{column}")


def _dim_column(owner: str, d: Dim) -> Column:
    c = _resolve(owner, d.model, d.column)
    if d.grain:
        c = time_grain(c, d.grain, d.kind)
    if d.transform is not None:
        c = d.transform(c)
    return c.alias(d.name)


def metric_query(
    models: Mapping[str, DataFrame],
    metrics: Sequence[str | Metric],
    by: Sequence[str | Dim] = (),
    where: Sequence[tuple[str, str, object]] = (),
    joins: Sequence[Join] = JOINS,
    catalog: Sequence[Metric] = CATALOG,
) -> DataFrame:
    """Evaluate ``metrics`` (``model.metric`` or :class:`Metric`) by ``by``.

    ``by`` holds ``model.column`` references or :class:`Dim` objects;
    ``where`` holds ``(model.column, operator, value)`` filters applied to the
    rows before aggregation.  Output: the group columns, then one column per
    metric named after it, in request order.  No dimensions gives one row.
    """
    ms = [m if isinstance(m, Metric) else find_metric(m, catalog) for m in metrics]
    dims = [d if isinstance(d, Dim) else Dim(d) for d in by]
    for _, op, _ in where:
        if op not in _OPERATORS:
            raise ValueError(f"unknown filter operator {op!r}; expected one of {sorted(_OPERATORS)}")
    owners: dict[str, list[Metric]] = {}
    for m in ms:
        owners.setdefault(m.model, []).append(m)
    group_names = [d.name for d in dims]
    parts = []
    for owner, owned in owners.items():
        rows = _grouped_rows(owner, models, dims, where, joins)
        aggs = [m.aggregate(F.col(f"_in_{m.column}") if m.column else F.lit(1)).alias(m.name) for m in owned]
        parts.append(rows.groupBy(*group_names).agg(*aggs))
    if len(parts) == 1:
        return parts[0].select(*group_names, *[m.name for m in ms])
    names = [m.name for m in ms]
    if len(set(names)) != len(names):
        raise ValueError("metrics of different models share a name; request them separately")
    types = {f.name: f.dataType for p in parts for f in p.schema.fields}
    aligned = [
        p.select(*group_names, *[
            F.col(n) if n in p.columns else F.lit(None).cast(types[n]).alias(n) for n in names
        ])
        for p in parts
    ]
    unioned = reduce(DataFrame.unionByName, aligned)
    # Each metric is set in exactly one branch per group; max picks it.
    return unioned.groupBy(*group_names).agg(*[F.max(n).alias(n) for n in names])
