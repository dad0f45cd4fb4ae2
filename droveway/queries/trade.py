"""Jobs on stored movements: totals, suppliers, tracing and the trade network."""

from pyspark.sql import DataFrame, SparkSession

from droveway.analytics import (
    communities,
    contact_chains,
    flows,
    networks,
    origins,
    suppliers,
    tracing,
)
from droveway.analytics.places import with_municipalities
from droveway.sources.tables import read_table, read_tables


def movement_class_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals by origin type, destination type and species."""
    return flows.class_totals(read_table(spark, data_dir, "movements"))


def municipality_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly origin-destination matrix of animals moved between municipalities."""
    movements, *lookup_tables = read_tables(
        spark, data_dir, "movements", "farms", "enterprises", "admin_units"
    )
    return flows.municipality_flows(
        with_municipalities(flows.with_heads(movements), *lookup_tables)
    )


def outflow_by_admin_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the animals leaving farms each year by locality, municipality, department and country."""
    return flows.outflow_by_admin_level(
        *read_tables(spark, data_dir, "movements", "farms", "admin_units")
    )


def farm_head_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly inflow, outflow and running balance of animals for each farm."""
    return flows.farm_head_balance(read_table(spark, data_dir, "movements"))


def herd_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sex and age distribution of moved animals by destination type and year."""
    return flows.herd_mix(read_table(spark, data_dir, "movements"))


def top_supplier_farms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten supplier farms of each enterprise by head count."""
    return suppliers.top_supplier_farms(read_table(spark, data_dir, "movements"))


def indirect_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the farms that supply each slaughterhouse through one intermediate farm."""
    return suppliers.indirect_suppliers(read_table(spark, data_dir, "movements"))


def slaughter_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each slaughterhouse's yearly head count to the municipalities of its direct and indirect suppliers."""
    return origins.slaughter_origins(
        *read_tables(spark, data_dir, "movements", "farms", "admin_units")
    )


def trace_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace where animals from the municipality with the most farms may have moved in the latest year."""
    movements, farms, admin_units = read_tables(
        spark, data_dir, "movements", "farms", "admin_units"
    )
    return tracing.trace_forward(
        movements, tracing.farms_of_largest_municipality(farms, admin_units)
    )


def trace_back_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the full supply chain of the busiest slaughterhouse, by supplier tier."""
    movements = read_table(spark, data_dir, "movements")
    return tracing.trace_back(movements, tracing.busiest_slaughterhouse(movements))


def contact_chain_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of upstream and downstream sites in each site's contact chains, per year."""
    return contact_chains.contact_chain_sizes(read_table(spark, data_dir, "movements"))


def farm_trade_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each year's farm-to-farm trade graph."""
    return networks.farm_networks(read_table(spark, data_dir, "movements"))


def site_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each site's centrality by the share of animal flow that passes through it."""
    return networks.site_rank(read_table(spark, data_dir, "movements"))


def trade_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of sites that trade animals mostly with each other."""
    return communities.trade_communities(read_table(spark, data_dir, "movements"))
