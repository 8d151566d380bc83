"""Entity resolution for client records. The load identifies clients by exact name, which is unreliable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tallyhouse.functions.text import normalize_email, normalize_name, normalize_phone
from tallyhouse.operators.components import connected_components, edges_by_shared_value
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.shaping import explode_records
from tallyhouse.operators.similarity import find_similar_pairs
from tallyhouse.operators.staging import stage
from tallyhouse.sources.dataset import Dataset

_CONTACT_KEY = ["channel", "contact"]


def group_clients_by_contact(clients: DataFrame) -> DataFrame:
    """Group clients into connected components linked by shared emails or phone numbers.

    ``group_id`` is the lowest client id in the group. A client with no shared contacts forms a group of size 1.
    """
    edges = edges_by_shared_value(
        _explode_contacts(clients).select("client_id", *_CONTACT_KEY),
        "client_id",
        _CONTACT_KEY,
    )
    components = connected_components(edges).toDF("client_id", "group_id")

    group_sizes = components.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    group_id = coalesce("group_id", "client_id").alias("group_id")
    client_groups = clients.join(components, "client_id", "left").select(
        "client_id", group_id
    )
    return lookup_join(client_groups, group_sizes, ["group_id"]).fillna(
        1, ["group_size"]
    )


def find_fuzzy_name_matches(clients: DataFrame) -> DataFrame:
    """Return client pairs with the same birth date and names within edit distance 2, ignoring case and spacing."""
    normalized = clients.select(
        "client_id", "birth_date", normalize_name(col("name")).alias("name")
    )
    pairs = find_similar_pairs(
        normalized.filter("birth_date IS NOT NULL AND name != ''"),
        "client_id",
        "name",
        ["birth_date"],
    )
    return pairs.toDF("client_id_a", "client_id_b", "distance")


def find_duplicate_clients(clients: DataFrame) -> DataFrame:
    """Map each duplicate ``client_id`` to its ``surviving_id``, the lowest id among the matching records.

    Two records match if they meet the ``find_fuzzy_name_matches`` criteria and share an email or phone number.
    Matches are transitive. Records with identical birth date, contact and normalized name are linked to the one
    with the lowest id, and only that record goes through fuzzy matching.
    """
    blocking_key = ["birth_date", *_CONTACT_KEY]
    normalized = _explode_contacts(clients).select(
        "client_id", *blocking_key, normalize_name(col("name")).alias("name")
    )
    normalized = stage(normalized.filter("birth_date IS NOT NULL AND name != ''"))
    distinct_names = normalized.groupBy(*blocking_key, "name").agg(
        F.min("client_id").alias("client_id")
    )
    fuzzy_matches = find_similar_pairs(
        distinct_names, "client_id", "name", blocking_key
    ).toDF("node", "neighbour", "distance")
    edges = edges_by_shared_value(
        normalized, "client_id", [*blocking_key, "name"]
    ).unionByName(fuzzy_matches.drop("distance"))
    return connected_components(edges).toDF("client_id", "surviving_id")


def linked_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group client records that are connected through shared emails or phone numbers."""
    return group_clients_by_contact(Dataset(spark, data_dir).clients)


def similar_client_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of likely duplicate clients by fuzzy name matching."""
    return find_fuzzy_name_matches(Dataset(spark, data_dir).clients)


def _explode_contacts(clients: DataFrame) -> DataFrame:
    """Return one row per client and ``channel`` with a non-empty, normalized ``contact``."""
    channels = {
        "email": normalize_email(col("email")),
        "phone": normalize_phone(col("phone_number")),
    }
    contacts = explode_records(
        {"channel": name, "contact": value} for name, value in channels.items()
    )
    return clients.select("*", contacts).filter("contact != ''")
