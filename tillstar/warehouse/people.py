"""Customer entity resolution: find duplicate customers and merge them into master records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.datasets import SCHEMAS, table_path
from tillstar.functions.text import comparable_email, comparable_phone
from tillstar.operators.graphs import connected_components
from tillstar.operators.joins import lookup_join
from tillstar.storage import files
from tillstar.storage.scratch import scratch_scope
from tillstar.storage.tables import Load, SnapshotTable, Table


def find_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Map each duplicate `customer_key` to the lowest key connected by shared emails or phones.

    Each customer is linked only to the lowest key with the same contact, so the number of edges
    per contact grows linearly rather than quadratically.
    """
    # Emails contain an @ and phones only digits, so they can share a column without collisions.
    contact = F.explode(
        F.array(comparable_email(F.col("email")), comparable_phone(F.col("phone")))
    )
    contacts = customers.select("customer_key", contact.alias("contact")).dropna()
    contact_stats = contacts.groupBy("contact").agg(
        F.min("customer_key").alias("first_holder"), F.count("*").alias("holders")
    )
    edges = lookup_join(
        contacts, contact_stats.filter("holders > 1"), ["contact"], "customer_key"
    )
    components = connected_components(edges.select("customer_key", "first_holder"))
    return components.toDF("customer_key", "survivor_key")


class MergedCustomers:
    """A deduplicated customer dimension, its facts, and an archive of `retired` duplicates.

    Each retired row records the `survivor_key` that its ID now resolves to and the number of
    reassigned facts (`facts_moved`).
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = SCHEMAS["dw_customer"]
        self.customers = SnapshotTable(
            spark, files.join(path, "merged_customers"), schema
        )
        self.facts = SnapshotTable(
            spark, files.join(path, "merged_facts"), SCHEMAS["dw_fact"]
        )
        archive_schema = f"{schema}, survivor_key bigint, facts_moved bigint"
        self.retired = Table(
            spark, files.join(path, "retired_customers"), archive_schema, sparse=True
        )

    def start_from(self, data_dir: str) -> "MergedCustomers":
        self.customers.start_from(table_path(data_dir, "dw_customer"))
        self.facts.start_from(table_path(data_dir, "dw_fact"))
        return self

    def merge(self) -> None:
        """Merge each group of duplicates into its lowest key. Write nothing if there are none.

        The archive is written first and determines the key mapping. Facts are written next and the
        dimension last, so no fact is ever orphaned. An interrupted merge resumes under the same
        load name.
        """
        load = Load(f"merge-{len(self.customers.loads()) + 1}")
        customers = self.customers.read()
        facts = self.facts.read(without=load)
        if not self.retired.has(load):
            with scratch_scope(customers.sparkSession):
                duplicates = find_duplicate_customers(customers)
                if duplicates.isEmpty():
                    return
                fact_counts = facts.groupBy("customer_key").agg(
                    F.count("*").alias("facts_moved")
                )
                to_retire = duplicates.join(fact_counts, "customer_key", "left").fillna(
                    0
                )
                self.retired.write(customers.join(to_retire, "customer_key"), load)
        key_mapping = self.retired.read_loads([load.name]).select(
            "customer_key", "survivor_key"
        )
        master_key = F.coalesce("survivor_key", "customer_key")
        mapped_facts = lookup_join(
            facts, key_mapping, ["customer_key"], "fact_key", "left"
        )
        self.facts.write(mapped_facts.withColumn("customer_key", master_key), load)
        mapped_customers = customers.join(key_mapping, "customer_key", "left")
        self.customers.write(_build_master_records(mapped_customers, master_key), load)


def _build_master_records(customers: DataFrame, master_key: Column) -> DataFrame:
    """Return each group's survivor with the latest valid value of each contact field."""
    validity_checks = {
        "email": comparable_email(F.col("email")).isNotNull(),
        "phone": comparable_phone(F.col("phone")).isNotNull(),
        "city": F.trim("city") != "",
        "country": F.trim("country") != "",
    }
    recency = F.struct("loaded_at", "customer_key")
    latest_values = (
        F.max_by(name, F.when(is_valid, recency)).alias(f"best_{name}")
        for name, is_valid in validity_checks.items()
    )
    groups = customers.groupBy(master_key).agg(
        F.min_by(F.struct("*"), "customer_key").alias("own"), *latest_values
    )
    contact_cols = {name: F.coalesce(f"best_{name}", name) for name in validity_checks}
    return groups.select(
        "own.*", *(f"best_{name}" for name in validity_checks)
    ).withColumns(contact_cols)
