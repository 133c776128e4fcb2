"""Companies from made-up segments."""

from sparkintake.plans.companies import join_segments

SCHEMA = (
    "file_path string, record_no long, segment_id string, company_id string, static_details_company_name string, static_details_address string, "
    "static_details_taxpayer_taxpayer_type string, static_details_taxpayer_taxpayer_str string, static_details_taxpayer_taxpayer_num int, "
    "contacts_phone_number string, contacts_contact_person string"
)


def test_segments_become_one_row_per_company(spark):
    rows = [
        ("/a", 9, "STATC", "1", "Old", "x", "A", "0042", 7, "overlay", "overlay"),
        ("/b", 1, "STATC", "1", "Older", "x", "N", "0042", 7, None, None),
        ("/b", 2, "STATC", "1", "New", None, "A", "0042", 7, None, None),
        ("/b", 3, "CONTC", "1", "overlay", "overlay", "N", "1", 1, "+2", "Second"),
        ("/a", 10, "CONTC", "1", "overlay", "overlay", "N", "1", 1, "+1", "First"),
        ("/b", 4, "CONTC", "1", "overlay", "overlay", "N", "1", 1, "+2", "Second"),
        ("/a", 1, "CONTC", "2", "overlay", "overlay", "N", "1", 1, None, "Only"),
        ("/a", 2, "STATC", "3", "Text", "y", "A", "4x2", 7, None, None),
        ("/a", 3, "STATC", "4", "Number", "y", "N", None, 7, None, None),
        ("/a", 4, "STATC", "5", "Other", "y", "Z", "5", 7, None, None),
        ("/a", 5, "OTHER", "6", "Ignored", "y", "A", "5", 7, None, None),
        ("/a", 6, "STATC", None, "Nameless", "y", "A", "5", 7, None, None),
    ]
    got = {r["company_id"]: (*r[1:5], [tuple(c) for c in r["contacts"]]) for r in join_segments(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {
        "1": ("New", None, "A", 42, [("+1", "First"), ("+2", "Second"), ("+2", "Second")]),
        "2": (None, None, None, None, [(None, "Only")]),
        "3": ("Text", "y", "A", None, []),
        "4": ("Number", "y", "N", 7, []),
        "5": ("Other", "y", "Z", None, []),
    }
