"""Patient identity clusters: records that probably belong to one person or household.

Two patients are linked when they share name and birth date, a contact row,
a phone number or a non-empty email; clusters are the connected components of
these links.  Each shared value defines a *group*; instead of emitting all
pairs inside a group (quadratic in its size) every patient is a member of its
groups, and labels are propagated through the membership table:

1. each group takes the smallest label of its members;
2. each patient takes the smallest label of its groups;

until no label changes.  Both steps are partially aggregated ``groupBy``
operations, so a very large group (a shared household phone, the care-home
contact) costs one partial row per task, never one task's worth of pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labspark.operators.numbering import reliable_checkpoint
from labspark.sources.tables import LabTables


def identity_groups(patients: DataFrame, contacts: DataFrame) -> DataFrame:
    """Membership rows (customer_id, group) for every linking value a patient carries."""
    with_contact = patients.select("customer_id", "contact_id", "first_name", "last_name", "date_of_birth").join(
        contacts.select("contact_id", "phone_number", "email"), "contact_id", "left"
    )
    name_key = F.when(
        F.col("first_name").isNotNull() & F.col("last_name").isNotNull() & F.col("date_of_birth").isNotNull(),
        F.to_json(F.struct(F.lit("name").alias("k"), "first_name", "last_name", F.col("date_of_birth").cast("string").alias("dob"))),
    )
    contact_key = F.when(F.col("contact_id").isNotNull(), F.concat(F.lit("contact:"), F.col("contact_id").cast("string")))
    phone_key = F.when(F.col("phone_number").isNotNull(), F.concat(F.lit("phone:"), F.col("phone_number")))
    email_key = F.when(F.col("email").isNotNull() & (F.col("email") != ""), F.concat(F.lit("email:"), F.col("email")))
    groups = with_contact.select(
        "customer_id", F.explode(F.array(name_key, contact_key, phone_key, email_key)).alias("grp")
    ).filter(F.col("grp").isNotNull())
    return groups.distinct()


def patient_identity_clusters(patients: DataFrame, contacts: DataFrame) -> DataFrame:
    """One row per patient: ``cluster_id`` (smallest customer id in its cluster) and ``cluster_size``."""
    members = reliable_checkpoint(identity_groups(patients, contacts))
    labels = reliable_checkpoint(
        patients.select("customer_id").distinct().withColumn("label", F.col("customer_id"))
    )
    while True:
        group_labels = members.join(labels, "customer_id").groupBy("grp").agg(F.min("label").alias("glabel"))
        offered = members.join(group_labels, "grp").groupBy("customer_id").agg(F.min("glabel").alias("offer"))
        updated = labels.join(offered, "customer_id", "left").select(
            "customer_id",
            F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label"),
            (F.coalesce(F.col("offer"), F.col("label")) < F.col("label")).alias("_changed"),
        )
        updated = reliable_checkpoint(updated)
        changed = not updated.filter("_changed").isEmpty()
        labels = updated.drop("_changed")
        if not changed:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        "customer_id", F.col("label").alias("cluster_id"), F.col("cluster_size").cast("long")
    )


def patient_identity_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    t = LabTables(spark, root)
    return patient_identity_clusters(t.patients, t.contacts)
