import pytest

from tests.helpers import STAFF, staff_spec
from vaultloom import AuditColumns, Descriptor, DescriptorError
from vaultloom.jobs.common import model
from vaultloom.model import Dialect, Extraction
from vaultloom.plans.load import group_by_load_order

AUDIT_COLUMNS = ["ldts", "rsrc", "meta_is_deleted", "meta_job_instance_id"]


def test_layout_depends_on_table_kind_not_name():
    assert {table.name: table.layout.columns for table in STAFF.tables} == {
        "homes": ["hk_person", "town", "hdiff", *AUDIT_COLUMNS],
        "jobs": ["lk_job", "hk_person", "hk_firm", *AUDIT_COLUMNS],
        "persons": ["hk_person", "person", *AUDIT_COLUMNS],
        "firms": ["hk_firm", "firm", *AUDIT_COLUMNS],
    }


def test_nested_link_hashes_all_hub_keys_and_stores_direct_parent_keys():
    link = model("review_sites").table("job_site_link")
    assert link.business_key == ("test_field", "firm", "job_title", "job_location")
    assert link.layout.columns[:4] == [
        "lk_job_site",
        "lk_job_review",
        "hk_location",
        "current_status",
    ]


def test_parents_are_loaded_before_their_children():
    assert [
        [table.name for table in tier]
        for tier in group_by_load_order(model("review_sites").tables)
    ] == [
        ["employer_hub", "job_hub", "location_hub"],
        ["job_review_lnk"],
        ["job_site_link"],
        ["headline_sat"],
    ]


@pytest.mark.parametrize(
    ("position", "change", "complaint"),
    [
        (0, {"parent_table": "nobody"}, "parent of homes 'nobody'"),
        (0, {"parent_table": None}, "needs one parent"),
        (0, {"key_column_name": "hk_firm"}, "two business keys"),
        (0, {"key_column_name": "town"}, "a column twice"),
        (1, {"link_objects": ["persons", "jobs"]}, "their own parents"),
        (1, {"link_objects": ["homes", "firms"]}, "a satellite as its parent"),
        (1, {"table_name": "firms"}, "declared twice"),
        (1, {"table_name": "jobs; DROP"}, "not a name"),
        (2, {"hkey": ["person", "undeclared"]}, "undeclared"),
        (2, {"hkey": []}, "needs a business key"),
        (2, {"stereotype": "bridge"}, "stereotype"),
    ],
)
def test_rejects_invalid_model(position, change, complaint):
    spec = staff_spec()
    spec["data_vault_model"][0]["tables"][position].update(change)
    with pytest.raises(DescriptorError, match=complaint):
        Descriptor.from_dict(spec)


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"targets": [{"table_name": "nowhere"}]}, "nowhere"),
        ({"technical_type": "BLOB"}, "BLOB"),
        ({"field_name": "Town"}, "declared twice"),
        ({"hard_rules": {"shout": True}}, "shout"),
    ],
)
def test_rejects_invalid_field(change, complaint):
    spec = staff_spec()
    spec["fields"][3].update(change)
    with pytest.raises(DescriptorError, match=complaint):
        Descriptor.from_dict(spec)


@pytest.mark.parametrize(
    "extraction",
    [
        {"codepage": "EBCDIC"},
        {"codepage": "base64"},
        {"columnseparator": ""},
        {"rowseparator": ""},
        {"rowseparator": ",\n"},
        {"codepage": "ASCII", "columnseparator": "§"},
        {"reject_procedure": "ignore"},
        {"increment_logic": "undeclared"},
        {"load_time_field": "town"},
        {"uniform_files": True, "skip_first_rows": 2},
    ],
)
def test_rejects_invalid_extraction_settings(extraction):
    with pytest.raises(DescriptorError):
        Descriptor.from_dict(staff_spec(**extraction))


def test_missing_key_error_includes_key_name():
    with pytest.raises(DescriptorError, match="pipeline_name"):
        Descriptor.from_dict({})


def test_normalizes_settings_and_ignores_empty_or_unknown_ones():
    spec = staff_spec(
        codepage="iso-8859-1", skip_first_rows="2", reject_procedure="", comment="x"
    )
    assert Descriptor.from_dict(spec).extraction == Extraction(
        dialect=Dialect("ISO_8859_1", skip_rows=2)
    )


def test_audit_columns_are_configurable():
    config = {"technical_fields": {"ldts": {"name": "LOADED", "type": "timestamp"}}}
    descriptor = Descriptor.from_dict(staff_spec(), AuditColumns.from_dict(config))
    assert descriptor.table("firms").layout.columns == [
        "hk_firm",
        "firm",
        "LOADED",
        *AUDIT_COLUMNS[1:],
    ]


def test_model_subset_keeps_only_required_fields():
    assert [field.name for field in STAFF.only("firms").fields] == [
        "firm",
        "number",
        "seen",
    ]


def test_hub_and_descendants_are_listed_in_dependency_order():
    descriptor = model("reviews")
    tables = descriptor.beneath(descriptor.table("job_hub"))
    assert [table.name for table in tables] == [
        "job_hub",
        "job_review_lnk",
        "review_sat",
    ]
