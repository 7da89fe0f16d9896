"""Row and column restrictions by viewer.

Entitlements map a login to roles: executives and finance see every row, regional
managers the sales of their regions, reps their own sales; money is masked for every
role except finance. The model is restricted before any measure runs, so no measure
that widens its filters can reach rows outside the viewer's scope. These functions
shape results; they are not a security boundary against someone who can read files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.parsing import trim_ws
from starmart.plans.model import StarModel

EXECUTIVE = "Executive"
FINANCE = "Finance"
MANAGER = "Regional Sales Manager"
REP = "Sales Rep"
# Money columns hidden from every role but finance. Discount is hidden too, since
# net = gross − discount would reveal it.
CONFIDENTIAL = ["net_amount", "discount_amount", "cost_amount"]


def normalize_principal(c) -> F.Column:
    """Logins compare after trimming white space and lower-casing."""
    return F.lower(trim_ws(c))


def normalized_entitlements(entitlements: DataFrame) -> DataFrame:
    return entitlements.select(
        normalize_principal("principal").alias("principal"), "role", "sales_rep_key", "region_key"
    )


def principal_regions(entitlements: DataFrame) -> DataFrame:
    """(principal, region_key) for every manager entitlement, each pair once."""
    ent = normalized_entitlements(entitlements)
    return ent.where((F.col("role") == MANAGER) & F.col("region_key").isNotNull()).select(
        "principal", "region_key"
    ).distinct()


def principal_reps(entitlements: DataFrame) -> DataFrame:
    """(principal, sales_rep_key) for every rep entitlement, each pair once."""
    ent = normalized_entitlements(entitlements)
    return ent.where((F.col("role") == REP) & F.col("sales_rep_key").isNotNull()).select(
        "principal", "sales_rep_key"
    ).distinct()


def _one(entitlements: DataFrame, principal: str) -> DataFrame:
    return normalized_entitlements(entitlements).where(F.col("principal") == principal.strip().lower())


def mask_confidential(df: DataFrame, role: str, cols: list[str] = CONFIDENTIAL) -> DataFrame:
    """Replaces confidential money columns with typed NULLs for roles other than finance."""
    if role == FINANCE:
        return df
    present = [c for c in cols if c in df.columns]
    return df.select(
        *[F.lit(None).cast(df.schema[c].dataType).alias(c) if c in present else F.col(c) for c in df.columns]
    )


def restrict_to_region(model: StarModel, entitlements: DataFrame, principal: str) -> StarModel:
    """The model as a regional manager sees it: facts of their regions only."""
    regions = _one(entitlements, principal).where(
        (F.col("role") == MANAGER) & F.col("region_key").isNotNull()
    ).select("region_key").distinct()
    fact = model.fact.join(regions, "region_key", "left_semi")
    dims = model.regions.join(regions, "region_key", "left_semi") if model.regions is not None else None
    return StarModel(fact, model.customers, model.products, dims, model.reps)


def restrict_to_rep(model: StarModel, entitlements: DataFrame, principal: str) -> StarModel:
    """The model as a rep sees it: their own sales, and only their own rep row."""
    reps = _one(entitlements, principal).where(
        (F.col("role") == REP) & F.col("sales_rep_key").isNotNull()
    ).select("sales_rep_key").distinct()
    fact = model.fact.join(reps, "sales_rep_key", "left_semi")
    rep_dim = model.reps.join(reps, "sales_rep_key", "left_semi") if model.reps is not None else None
    return StarModel(fact, model.customers, model.products, model.regions, rep_dim)


def view_for(model: StarModel, entitlements: DataFrame, principal: str) -> StarModel:
    """The model a login may see: the union of what each of its roles reaches, masked
    unless it holds a finance role. Someone who is a rep only sees only their own rep row. An
    unknown login sees no rows."""
    mine = _one(entitlements, principal)
    roles = {r["role"] for r in mine.select("role").distinct().collect()}
    fact, rep_dim = model.fact, model.reps
    if not roles & {EXECUTIVE, FINANCE}:
        regions = mine.where((F.col("role") == MANAGER) & F.col("region_key").isNotNull()).select(
            "region_key", F.lit(True).alias("_by_region")
        ).distinct()
        reps = mine.where((F.col("role") == REP) & F.col("sales_rep_key").isNotNull()).select(
            "sales_rep_key", F.lit(True).alias("_by_rep")
        ).distinct()
        fact = (
            fact.join(regions, "region_key", "left")
            .join(reps, "sales_rep_key", "left")
            .where(F.col("_by_region").isNotNull() | F.col("_by_rep").isNotNull())
            .select(*model.fact.columns)
        )
        if MANAGER not in roles and rep_dim is not None:
            rep_dim = rep_dim.join(reps, "sales_rep_key", "left_semi")
    role = FINANCE if FINANCE in roles else (next(iter(roles)) if roles else REP)
    return StarModel(mask_confidential(fact, role), model.customers, model.products, model.regions, rep_dim)
