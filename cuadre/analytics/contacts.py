"""Duplicate contact detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.frames import filter_without_pushdown, project, union_by_name
from cuadre.functions.rules import NO_TAX_ID, normalize_phone, normalize_tax_id
from cuadre.functions.text import ascii_lower, normalize_name
from cuadre.functions.variant import read_json
from cuadre.operators.graphs import connected_components
from cuadre.operators.joins import (
    skew_aware_join,
    materialize_for_join,
    get_shuffle_partitions,
    explode_tile_pairs,
)
from cuadre.sources.scratch import materialize

# A tax id, phone or email shared by more contacts than this is treated as a placeholder and not matched on.
PLACEHOLDER_USAGE_THRESHOLD = 10

# Shorter names are within one edit of too many unrelated names; longer values are free-text notes.
NAME_LENGTH_RANGE = (8, 80)
# Target contacts per tile for each name. Tiling spreads pair generation for common names across tasks.
TILE_SIZE = 500


def contact_clusters(contacts: DataFrame) -> DataFrame:
    """Cluster contacts by shared tax id, phone or email, returning each with its cluster's minimum id and size."""
    identifier_exprs = {
        "rnc": F.nullif(
            normalize_tax_id(read_json("identificacion", "string", "number")),
            F.lit(NO_TAX_ID),
        ),
        "phone": normalize_phone("telefono_principal", "celular"),
        "email": F.when(F.col("correo").contains("@"), ascii_lower(F.trim("correo"))),
    }
    identifiers = (
        project(contacts, id="id", **identifier_exprs)
        .unpivot("id", list(identifier_exprs), "kind", "value")
        .dropna()
    )
    shared_identifiers = (
        identifiers.groupBy("kind", "value")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("uses"))
        .where(F.col("uses").between(2, PLACEHOLDER_USAGE_THRESHOLD))
    )
    # Linking each contact to the minimum id sharing its identifier connects them all without generating every pair.
    edges = skew_aware_join(
        identifiers, shared_identifiers, ["kind", "value"], "inner", spread_by="id"
    )
    members = connected_components(
        edges.where("id <> first_id").select("id", "first_id")
    )

    clusters = members.groupBy("component").agg(
        F.min("node").alias("least"), F.count("*").alias("members")
    )
    assignments = skew_aware_join(
        members, materialize_for_join(clusters), "component", spread_by="node"
    ).withColumnRenamed("node", "id")
    return project(
        contacts.join(assignments, "id", "left"),
        source_id="id",
        cluster_id=F.coalesce("least", "id"),
        cluster_size=F.coalesce("members", F.lit(1)),
    )


def find_name_matches(contacts: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Return all contact pairs whose normalized names have an edit distance of at most 1.

    Distinct names are matched first and then expanded to contacts, so the cost is linear in
    the number of names plus the number of output pairs.

    Tables with one row per distinct name use sort-merge joins. Spark would otherwise broadcast them
    based on their compressed file size, although they are many times larger in a single process's memory.
    """
    contact_names = project(contacts, id="id", name=normalize_name("nombre"))
    contact_names = filter_without_pushdown(
        contact_names, F.length("name").between(*NAME_LENGTH_RANGE)
    )
    tile_counts = contact_names.groupBy("name").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    tile = F.pmod(F.xxhash64("id"), F.coalesce("tiles", F.lit(1)))
    tiles = materialize(
        skew_aware_join(
            contact_names,
            materialize_for_join(tile_counts.where("tiles > 1")),
            "name",
            spread_by="id",
        )
        .groupBy("name", tile.alias("tile"))
        .agg(F.collect_list("id").alias("ids"))
    )

    name_stats = tiles.groupBy("name").agg(
        F.sum(F.size("ids")).alias("contacts"), F.max("tile").alias("last")
    )
    exact_matches = project(
        name_stats.where("contacts > 1"), name_a="name", name_b="name"
    )
    pairs = union_by_name(
        [exact_matches, _find_single_edit_pairs(name_stats.select("name"))]
    )
    for side in "ab":
        last_tiles = name_stats.select("name", "last").toDF(
            f"name_{side}", f"last_{side}"
        )
        pairs = pairs.join(last_tiles.hint("merge"), f"name_{side}")
    pairs = explode_tile_pairs(pairs, ["name_a", "name_b"], "last_a", "last_b")
    for side in "ab":
        join_keys = [f"name_{side}", f"tile_{side}"]
        pairs = pairs.join(
            tiles.toDF(*join_keys, f"ids_{side}").hint("merge"), join_keys
        )
    contact_pairs = (
        pairs.repartition(
            get_shuffle_partitions(pairs), "name_a", "tile_a", "name_b", "tile_b"
        )
        .select(
            F.expr("CAST(name_a <> name_b AS INT) AS distance"),
            "ids_b",
            F.explode("ids_a").alias("a"),
        )
        .select("distance", "a", F.explode("ids_b").alias("b"))
        .where("distance = 1 OR a < b")
    )
    return project(
        contact_pairs,
        source_id_a=F.least("a", "b"),
        source_id_b=F.greatest("a", "b"),
        distance="distance",
    )


def _find_single_edit_pairs(names: DataFrame) -> DataFrame:
    """Return unordered pairs of distinct names that differ by one insertion, deletion or substitution.

    Two such names become equal when a character is deleted from the longer one, or from both at the
    same position. Joining on these deletion variants therefore finds all matches with few false positives.

    There is one variant per character, but Spark estimates the same row count as for the input names.
    The variants are therefore generated across many partitions and never broadcast.
    """
    repartitioned = names.repartition(get_shuffle_partitions(names), "name")
    positions = repartitioned.withColumn(
        "position", F.explode(F.sequence(F.lit(1), F.length("name")))
    )
    deletions = positions.withColumn(
        "rest", F.xxhash64(F.overlay("name", F.lit(""), "position", 1))
    )
    left, right = (
        deletions.withColumnRenamed("name", side).hint("merge")
        for side in ("name_a", "name_b")
    )
    substitution_pairs = left.join(right, ["rest", "position"]).where("name_a < name_b")
    deletion_pairs = left.join(
        project(names, name_b="name", rest=F.xxhash64("name")), "rest"
    )
    candidates = union_by_name(
        pairs.select("name_a", "name_b")
        for pairs in (substitution_pairs, deletion_pairs)
    )
    return candidates.distinct().where(F.levenshtein("name_a", "name_b") == 1)
