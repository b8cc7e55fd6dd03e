"""Tests that read exported files as a downstream consumer would."""

import json

from chartledger.jobs import exports, transform
from chartledger.model import CURRENT, PLACEHOLDER_EMAIL, PLACEHOLDER_NUMBER
from chartledger.plans import resources
from chartledger.queries.lookups import standard_resource_export
from chartledger.sources.tables import read_table
from tests.support import day, create_raw_df, record, collect_sorted_tuples

TODAY = day("2026-07-01")


def read_json_lines(directory) -> list[dict]:
    contents = [file.read_bytes() for file in directory.glob("part-*")]
    return [json.loads(line) for content in contents for line in content.splitlines()]


def has_empty_member(value) -> bool:
    if isinstance(value, dict | list) and value:
        return any(
            map(has_empty_member, value.values() if isinstance(value, dict) else value)
        )
    return not value


def test_document_export_nests_telecom_and_ordered_versions(spark, store, tmp_path):
    raw_df = create_raw_df(
        spark, record(visit="2024-03-05", address='"Ark"\n𠮷'), record(phone_number="1")
    )
    transform.rebuild_current(store, raw_df)
    transform.rebuild_history(store, raw_df)
    exports.export_documents(store, str(tmp_path / "out"))

    (document,) = read_json_lines(tmp_path / "out")
    assert list(document) == [*CURRENT.columns, "versions"]
    assert document["address"] == '"Ark"\n𠮷'
    assert document["telecom"] == {"phone": None, "email": "ira@clinic.example"}
    end_dates_and_phones = [
        (v["valid_to"], v["telecom"]["phone"]) for v in document["versions"]
    ]
    assert end_dates_and_phones == [("2024-03-05", "1"), (None, None)]


def test_resource_export_maps_codes_and_quarantines_invalid_records(
    spark, store, tmp_path
):
    valid_record = record(
        gender="F", marital_status="Widowed", phone_number="1", email=PLACEHOLDER_EMAIL
    )
    invalid_records = [
        record(PLACEHOLDER_NUMBER),
        record("K2", gender="?", birth_date="2030-01-01"),
        record("K3", address="bell\x07"),
    ]
    transform.rebuild_current(
        store, create_raw_df(spark, valid_record, *invalid_records)
    )
    exports.export_resources(store, str(tmp_path / "out"), TODAY)

    (resource,) = read_json_lines(tmp_path / "out" / "conforms=true")
    assert resource.pop("identifier")[0]["value"] == "K1"
    assert resource == {
        "resourceType": "Patient",
        "id": "a1bba9704da78d22c74f1c2b0acf4213",
        "name": [{"text": "Ira Vole"}],
        "telecom": [{"system": "phone", "value": "1"}],
        "gender": "female",
        "birthDate": "1980-02-03",
        "address": [{"text": "1 Quay"}],
        "maritalStatus": {
            "coding": [{"system": resources.MARITAL_SYSTEM, "code": "W"}],
            "text": "Widowed",
        },
    }
    assert {
        row["problems"] for row in read_json_lines(tmp_path / "out" / "conforms=false")
    } == {
        "not_one_person",
        "uncoded_gender,impossible_birth_date",
        "control_characters",
    }


def test_every_patient_is_quarantined_or_exported_without_empty_members(
    spark, rough_dir, empty_dir
):
    exported_df = standard_resource_export(spark, rough_dir)
    assert collect_sorted_tuples(exported_df, "id") == collect_sorted_tuples(
        read_table(spark, rough_dir, CURRENT), "id"
    )
    for row in exported_df.collect():
        assert row.conforms == (row.problems is None) == (row.resource is not None)
        assert not (row.conforms and has_empty_member(json.loads(row.resource)))
    assert standard_resource_export(spark, empty_dir).isEmpty()
