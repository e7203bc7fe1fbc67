"""Entity resolution: group ids linked, directly or transitively, by shared
contact values.

The links form a bipartite graph (id - contact value). Connected components
come from min-label propagation done with joins and grouped minimums: every
id starts labelled with itself, each contact value takes the smallest label
among its ids, each id takes the smallest label among its values, until no
label changes; after each round an id also takes its label's label (pointer
jumping), so long chains need few rounds. Minimums are partial aggregates, so
a contact shared by a huge number of ids is combined map-side; the labels are
checkpointed to the shared checkpoint folder every round, so lineage stays
short however many rounds the graph needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsift.session import ensure_checkpoint_dir

def connected_components(ids: DataFrame, links: DataFrame) -> DataFrame:
    """``ids``: one column ``id`` (distinct). ``links``: (``id``, ``value``)
    pairs. Returns (id, cluster_id, cluster_size) where cluster_id is the
    smallest id of the component."""
    ensure_checkpoint_dir(ids.sparkSession)
    links = links.select("id", "value").distinct().checkpoint()
    labels = ids.select("id", F.col("id").alias("label")).checkpoint()
    # Labels only decrease and are ids of the same component, so the loop
    # ends, with every id labelled by its component's smallest id.
    while True:
        value_label = links.join(labels, "id").groupBy("value").agg(F.min("label").alias("vlabel"))
        offered = links.join(value_label, "value").groupBy("id").agg(F.min("vlabel").alias("offer"))
        step = labels.join(offered, "id", "left").select(
            "id", F.col("label").alias("_old"), F.least("label", F.coalesce("offer", "label")).alias("label"))
        # Pointer jumping: take the label's own label too, which halves long chains.
        parent = step.select(F.col("id").alias("_pid"), F.col("label").alias("_plabel"))
        new = (step.join(parent, step["label"] == parent["_pid"], "left")
                   .select("id", F.least("label", F.coalesce("_plabel", "label")).alias("label"), "_old")
                   .withColumn("_changed", F.col("label") < F.col("_old")).drop("_old")
                   .checkpoint())
        changed = new.where("_changed").limit(1).count()
        labels = new.drop("_changed")
        if not changed:
            break
    sizes = labels.groupBy("label").agg(F.count("*").alias("cluster_size"))
    return labels.join(sizes, "label").select("id", F.col("label").alias("cluster_id"), "cluster_size")
