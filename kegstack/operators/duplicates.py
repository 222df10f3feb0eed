"""Entity resolution for listings that may be duplicates or belong to the same business."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kegstack.functions.contacts import phone_key, site_key
from kegstack.functions.text import standardised, standardised_columns
from kegstack.operators.cleaning import drop_null_cities
from kegstack.operators.components import connected_components
from kegstack.operators.edit_join import find_fuzzy_pairs
from kegstack.operators.snapshots import get_current_records
from kegstack.sources.scratch import materialise, materialise_lookup

# Listings with the same name and city are salted across up to this many join keys to limit skew.
NAME_SHARDS = 256


def find_similar_name_pairs(records: DataFrame, max_edits: int = 2) -> DataFrame:
    """Find all pairs of current listings in the same city with names within ``max_edits``.

    Distinct names are matched first, and only confirmed matches are joined back to their listings.
    """
    listings = materialise(
        get_current_records(records, ["name", "city"])
        .select(
            standardised("city").alias("block"),
            standardised("name").alias("text"),
            F.pmod(F.xxhash64("brewery_id"), F.lit(NAME_SHARDS)).alias("shard"),
            "brewery_id",
        )
        .dropna(),
        "listings",
    )
    names = materialise(
        listings.groupBy("block", "text").agg(
            F.collect_set("shard").alias("shards"), F.count("*").alias("listings")
        ),
        "names",
    )
    exact_matches = names.filter(F.col("listings") > 1).select(
        F.struct("*"), F.struct("*"), F.lit(0)
    )
    name_pairs = (
        find_fuzzy_pairs(names, max_edits)
        .union(exact_matches)
        .selectExpr(
            "*", "probe.block AS city", "probe.text AS name_a", "entry.text AS name_b"
        )
    )
    id_a, id_b = F.col("id_a"), F.col("id_b")
    return (
        name_pairs.withColumn("shard_a", F.explode("probe.shards"))
        .join(
            listings.toDF("city", "name_a", "shard_a", "id_a"),
            ["city", "name_a", "shard_a"],
        )
        .withColumn("shard_b", F.explode("entry.shards"))
        .join(
            listings.toDF("city", "name_b", "shard_b", "id_b"),
            ["city", "name_b", "shard_b"],
        )
        .filter((F.col("edit_distance") > 0) | (id_a < id_b))
        .select(
            F.least(id_a, id_b).alias("left_id"),
            F.greatest(id_a, id_b).alias("right_id"),
            "city",
            "edit_distance",
        )
    )


def group_by_shared_contacts(records: DataFrame) -> DataFrame:
    """Group current listings that are transitively connected by a shared phone or website.

    Each listing is linked to the minimum id with the same contact, which yields the same connected
    components as linking every pair.
    """
    listings = materialise(_with_contacts(records), "listings")
    contacts = listings.select("brewery_id", F.explode("contacts").alias("contact"))
    edges = _find_duplicates_by_key(contacts, ["contact"]).select(
        "brewery_id", "first_id"
    )
    return _with_groups(listings.select("brewery_id"), edges)


def count_deduplicated(records: DataFrame, max_edits: int = 2) -> DataFrame:
    """Count current ``listings`` and deduplicated ``breweries`` per standardised type and city.

    Listings match if they share a city and a phone or website, and their names are within
    ``max_edits``. Matches are transitive. Each brewery is counted under the type of its listing
    with the minimum id.
    """
    fields = ("name", "type", "city")
    current = _with_contacts(records, fields).withColumns(standardised_columns(*fields))
    listings = materialise(drop_null_cities(current), "listings")
    keyed_listings = (
        listings.dropna(subset="name")
        .withColumn("contact", F.explode("contacts"))
        .select("brewery_id", F.struct("city", "contact"), "name")
        .toDF("brewery_id", "block", "text")
    )
    candidates = materialise(
        _find_duplicates_by_key(keyed_listings, ["block"]).drop("first_id"), "suspects"
    )
    names = materialise(
        candidates.groupBy("block", "text").agg(F.min("brewery_id").alias("id")),
        "names",
    )
    exact_matches = _find_duplicates_by_key(candidates, ["block", "text"]).select(
        "brewery_id", "first_id"
    )
    fuzzy_matches = find_fuzzy_pairs(names, max_edits).select("probe.id", "entry.id")
    return (
        _with_groups(listings, exact_matches.union(fuzzy_matches))
        .groupBy("type", "city")
        .agg(
            F.count("*").alias("listings"),
            F.count_if(F.col("brewery_id") == F.col("group_id")).alias("breweries"),
        )
    )


def _with_contacts(records: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    # Website keys contain a dot and phone keys do not, so they cannot collide.
    contacts = F.array_compact(F.array(phone_key("phone"), site_key("website_url")))
    current = get_current_records(records, [*columns, "phone", "website_url"])
    return current.select("brewery_id", *columns, contacts.alias("contacts"))


def _find_duplicates_by_key(listings: DataFrame, keys: list[str]) -> DataFrame:
    """Return listings with duplicate keys, adding each group's minimum id as ``first_id``."""
    duplicate_keys = (
        listings.groupBy(*keys)
        .agg(F.min("brewery_id").alias("first_id"), F.count("*").alias("sharers"))
        .filter(F.col("sharers") > 1)
        .drop("sharers")
    )
    return listings.join(materialise_lookup(duplicate_keys, "shared"), keys)


def _with_groups(listings: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``group_id`` and ``group_size`` from the connected components of ``edges``.

    ``group_id`` is the group's minimum ``brewery_id``. Listings without edges form singleton groups.
    """
    groups = connected_components(edges.toDF("a", "b"))
    return (
        listings.join(
            groups.toDF("brewery_id", "group_id", "group_size"), "brewery_id", "left"
        )
        .withColumn("group_id", F.coalesce("group_id", "brewery_id"))
        .fillna({"group_size": 1})
    )
