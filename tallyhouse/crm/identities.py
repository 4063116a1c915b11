"""Identity resolution for parties. Each phone, email or customer code has exactly one owner, stable across runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.expressions import cols
from tallyhouse.functions.text import trim_to_null
from tallyhouse.model.lake import Lake
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import lookup_join, union_by_name
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import Table, Warehouse

from .survivors import SurvivorResolver

IDENTITY_KEY = ("identity_type", "identity_value")
PARTY_FIELDS = {
    "full_name": trim_to_null("full_name"),
    "phone": "normal_phone",
    "email": "normal_email",
}


def get_identity_table(warehouse: Warehouse) -> Table:
    """Return the identity table. `assigned_by` identifies the opt-in, if any, that assigned a phone to its owner."""
    return warehouse.table("identities", keys=IDENTITY_KEY)


def extract_customer_claims(customers: DataFrame) -> DataFrame:
    """Unpivot customer records into one row per customer and identity."""
    code_expr = f"IF({trim_to_null('customer_code')} IS NULL, NULL, customer_code)"
    claims = customers.selectExpr(
        f"stack(3, 'phone', normal_phone, 'email', normal_email, 'code', {code_expr}) AS (identity_type, identity_value)",
        "customer_id AS owner_id",
        "created_on",
        "true AS is_on_record",
        "CAST(NULL AS STRUCT<occurred_at: TIMESTAMP, token: STRING, phone: STRING>) AS assigned_by",
    )
    return claims.filter("identity_value IS NOT NULL")


def resolve_identity_owners(warehouse: Warehouse, *claim_dfs: DataFrame) -> DataFrame:
    """Return one row per identity, keeping its stored owner or else the earliest claim in the first input that has one.

    That customer is the `original_owner_id` and `owner_id` is their survivor, so undoing a merge restores ownership.
    """
    table = get_identity_table(warehouse)
    if table.exists:
        claim_dfs = (
            table.read().selectExpr(
                *IDENTITY_KEY, "original_owner_id AS owner_id", "assigned_by"
            ),
            *claim_dfs,
        )
    all_claims = union_by_name(
        *(
            df.selectExpr("*", f"{precedence} AS precedence")
            for precedence, df in enumerate(claim_dfs)
        )
    )
    sort_key = (
        "struct(precedence, assigned_by, created_on IS NULL, created_on, owner_id)"
    )
    winning_claims = all_claims.groupBy(*IDENTITY_KEY).agg(
        *cols(first=f"min({sort_key})", claimants="count_if(is_on_record)")
    )
    owner_columns = (
        "first.owner_id",
        "claimants",
        "first.assigned_by",
        "first.owner_id AS original_owner_id",
    )
    return SurvivorResolver(warehouse).resolve(
        winning_claims.selectExpr(*IDENTITY_KEY, *owner_columns), "owner_id"
    )


def sync_parties(
    parties_table: Table, customers: DataFrame, resolver: SurvivorResolver
) -> DataFrame:
    """Write one party per survivor. Staff correct parties manually, so the source record only fills empty fields."""
    parties = customers.select(*cols("customer_id", **PARTY_FIELDS))
    if parties_table.exists:
        stored = parties_table.read().select(
            *cols("customer_id", stored=f"struct({', '.join(PARTY_FIELDS)})")
        )
        coalesced_fields = {
            field: f"coalesce({trim_to_null(f'stored.{field}')}, {field})"
            for field in PARTY_FIELDS
        }
        parties = parties.join(stored, "customer_id", "full").select(
            *cols("customer_id", **coalesced_fields)
        )
    return parties_table.replace(resolver.only(parties))


def build_parties(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Update the party and identity tables from the current customers, and return the identities."""
    identities, _ = run_concurrently(
        lake.spark,
        lambda: get_identity_table(warehouse).replace(
            resolve_identity_owners(warehouse, extract_customer_claims(lake.customers))
        ),
        lambda: sync_parties(
            warehouse.table("parties"), lake.customers, SurvivorResolver(warehouse)
        ),
    )
    return identities.drop("assigned_by", "original_owner_id")


def party_identity_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the party and identity tables, assigning each shared identity to the oldest customer record."""
    return build_parties(Lake(spark, data_dir), Warehouse(spark, out_dir))


def find_duplicate_clusters(customers: DataFrame) -> DataFrame:
    """Return customers linked by a shared phone or email, directly or transitively, with their cluster.

    Customers who share an identity are linked to the lowest id among them rather than pairwise, so the edge count
    stays linear even when a placeholder phone appears on a million records.
    """
    claims = (
        extract_customer_claims(customers)
        .filter("identity_type <> 'code'")
        .select(*IDENTITY_KEY, "owner_id")
    )
    shared_identities = (
        claims.groupBy(*IDENTITY_KEY)
        .agg(*cols(b="min(owner_id)", sharers="count(*)"))
        .filter("sharers > 1")
    )
    edges = (
        lookup_join(claims, shared_identities, IDENTITY_KEY, "inner")
        .selectExpr("owner_id AS a", "b")
        .filter("a <> b")
    )
    components = connected_components(edges)
    clusters = components.groupBy("component").agg(
        *cols(cluster_id="min(node)", cluster_size="count(*)")
    )
    return lookup_join(components, clusters, "component").selectExpr(
        "node AS customer_id", "cluster_id", "cluster_size"
    )


def duplicate_customer_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster likely duplicate customer records, and publish clusters of two or more for review."""
    customers = Lake(spark, data_dir).customers
    duplicates = Warehouse(spark, out_dir).publish(
        "duplicate_customers", find_duplicate_clusters(customers)
    )
    return customers.join(duplicates, "customer_id", "left").select(
        *cols(
            "customer_id",
            cluster_id="coalesce(cluster_id, customer_id)",
            cluster_size="coalesce(cluster_size, 1)",
        )
    )
