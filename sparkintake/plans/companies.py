"""Companies put together from the segments of their mainframe records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkintake.functions.types import convert
from sparkintake.plans.documents import decode_companies
from sparkintake.plans.landing import Landing

# Segment names: a company's details, and one of its contacts.
DETAILS, CONTACT = "STATC", "CONTC"


def join_segments(records: DataFrame) -> DataFrame:
    """One row per ``company_id`` of the decoded ``records``, with its last details and all its contacts.

    Both segments use the same bytes, so a field is read only from its own segment.  The
    last details are those in the greatest path and there in the last record; without any
    they are NULL.  ``contacts`` is in order of path and record, and empty without any.
    ``taxpayer_no`` is written as text for type ``A`` and as a binary number for type ``N``;
    it is NULL for other types and for text that is no whole number.
    """
    place = ["file_path", "record_no"]
    kind = F.col("static_details_taxpayer_taxpayer_type")
    number = F.when(kind == "A", convert(F.col("static_details_taxpayer_taxpayer_str"), T.LongType())).when(
        kind == "N", F.col("static_details_taxpayer_taxpayer_num").cast("long")
    )
    details = F.struct(
        *place, F.col("static_details_company_name").alias("company_name"), F.col("static_details_address").alias("address"),
        kind.alias("taxpayer_type"), number.alias("taxpayer_no"),
    )
    contact = F.struct(*place, F.col("contacts_phone_number").alias("phone_number"), F.col("contacts_contact_person").alias("contact_person"))
    segment = F.col("segment_id")
    companies = records.where(F.col("company_id").isNotNull() & segment.isin(DETAILS, CONTACT)).groupBy("company_id").agg(
        F.max(F.when(segment == DETAILS, details)).alias("details"), F.array_sort(F.collect_list(F.when(segment == CONTACT, contact))).alias("contacts")
    )
    return companies.select(
        "company_id", *[f"details.{c}" for c in ("company_name", "address", "taxpayer_type", "taxpayer_no")],
        F.transform("contacts", lambda c: F.struct(c["phone_number"].alias("phone_number"), c["contact_person"].alias("contact_person"))).alias("contacts"),
    )


def assemble_companies(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every company of the mainframe files with its details and contacts."""
    return join_segments(decode_companies(Landing(spark, landing_dir)))
