"""Company entity resolution: ids that share a normalised name, joined
transitively into one entity.

Ids that share a name key are linked to the smallest of them, and the entities are
the connected components of those links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navspark.functions.text import alnum_key
from navspark.operators.components import connected_components
from navspark.sources.sinks import work_dir


def name_edges(stg_company: DataFrame) -> DataFrame:
    """Distinct (company_id, name_key) pairs of staged rows with both set."""
    return (
        stg_company.where(F.col("company_id").isNotNull() & F.col("company_name").isNotNull())
        .select("company_id", alnum_key("company_name").alias("name_key"))
        .distinct()
    )


def connected_ids(edges: DataFrame) -> DataFrame:
    """Per company_id, ``entity_id`` = the smallest id reachable through
    shared name keys."""
    work_dir(edges.sparkSession)  # checkpoints go to the session's shared folder
    edges = edges.checkpoint()
    smallest = edges.groupBy("name_key").agg(F.min("company_id").alias("first_id"))
    links = edges.join(smallest, "name_key").select("company_id", "first_id")
    components = connected_components(links, lambda df: df.checkpoint())
    return (
        edges.select("company_id")
        .distinct()
        .join(components.toDF("company_id", "entity_id"), "company_id", "left")
        .withColumn("entity_id", F.coalesce("entity_id", "company_id"))
        .checkpoint()
    )


def company_entities(stg_company: DataFrame) -> DataFrame:
    """One row per company id: its entity (smallest id in the group), the
    ids and the distinct name keys in the group."""
    edges = name_edges(stg_company)
    labels = connected_ids(edges)
    sizes = labels.groupBy("entity_id").agg(F.count(F.lit(1)).alias("n_ids"))
    keys = (
        edges.join(labels, "company_id")
        .groupBy("entity_id")
        .agg(F.count_distinct("name_key").alias("n_name_keys"))
    )
    return labels.join(sizes, "entity_id").join(keys, "entity_id").select(
        "company_id", "entity_id", "n_ids", "n_name_keys"
    )
