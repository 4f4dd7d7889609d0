import json
import os

import pytest

from civicpulse import schemas, storage
from civicpulse.sources import dumps
from civicpulse.sources.reports import REPORT_SCHEMAS, read_report_csv, write_report_csv
from civicpulse.sources.snapshots import checked_snapshot, fingerprint_columns, write_snapshot


def write_lines(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


# Made-up comment records for the test, with missing fields and awkward text.
RECORDS = [
    {"id": "a1", "link_id": "t3_s", "body": "Été ½   tab\there", "created_utc": 1, "score": -3,
     "edited": "false", "retrieved_on": 2, "author": "u", "stickied": False},
    {"id": "a2", "link_id": "t3_s", "created_utc": 5, "edited": "1514764800", "retrieved_on": 6,
     "author": "[deleted]"},
    {"id": "a2", "link_id": "t3_s", "body": "line\nbreak", "created_utc": 5, "retrieved_on": 7,
     "author": "v"},
]


def test_json_ingest_keeps_every_row(spark, scratch):
    src = f"{scratch}/raw/comments.json"
    write_lines(src, [json.dumps(r, ensure_ascii=False) for r in RECORDS])
    labels = f"{scratch}/raw/labels.csv"
    # Made-up label rows, with the padding and dirty values real label files carry.
    write_lines(labels, ["Input_id,labeldem,labelgop,labeldjt", "a1,0,0, 1", "a2,,x,-1 ", "a2,,x,-1 "])
    out = dumps.ingest(spark, {"comments": ("json", src), "labeled_data": ("csv", labels)},
                       f"{scratch}/snap")
    assert {r.source: (r.rows_read, r.rows_written) for r in out.collect()} == {
        "comments": (3, 3), "labeled_data": (3, 3)}
    back = spark.read.parquet(f"{scratch}/snap/comments").orderBy("retrieved_on").collect()
    assert back[0].body == RECORDS[0]["body"] and back[1].body is None
    assert back[2].body == "line\nbreak"
    lab = spark.read.parquet(f"{scratch}/snap/labeled_data").orderBy("labeldjt").collect()
    assert [r.labeldjt for r in lab] == [" 1", "-1 ", "-1 "]
    with pytest.raises(FileExistsError):
        dumps.ingest(spark, {"comments": ("json", src)}, f"{scratch}/snap")


def test_broken_lines_are_quarantined(spark, scratch):
    good = [json.dumps(r, ensure_ascii=False) for r in RECORDS]
    # Deliberately broken lines, made up for the test: a truncated record and junk.
    lines = [good[0], good[0][: len(good[0]) // 2], "", good[1], good[2], "{not json"]
    write_lines(f"{scratch}/broken.json", lines)
    parts = dumps.read_json_with_quarantine(spark, f"{scratch}/broken.json", schemas.COMMENTS,
                                            f"{scratch}/out")
    assert parts["parsed"].count() == 3
    corrupt = sorted(r[0] for r in parts["corrupt"].collect())
    assert corrupt == sorted([good[0][: len(good[0]) // 2], "{not json"])


def test_schema_inference(spark, scratch):
    write_lines(f"{scratch}/c.json", [json.dumps(r) for r in RECORDS])
    got = {r.column_name: r.data_type for r in dumps.inferred_schema_table(spark, f"{scratch}/c.json").collect()}
    assert got["id"] == "STRING" and got["score"] == "BIGINT" and got["stickied"] == "BOOLEAN"
    assert got["edited"] == "STRING"


def test_report_csv_round_trip(spark, scratch):
    df = spark.createDataFrame(
        [(" Spaced ", 2, 0.5, None), (None, 1, 1.0, 0.0), ("a,b\"c", 3, 0.25, 0.75),
         ("", 4, 0.0, 1.0)],
        REPORT_SCHEMAS["state"],
    )
    path = f"{scratch}/state"
    write_report_csv(df, path)
    back = sorted(repr(tuple(r)) for r in read_report_csv(spark, path, REPORT_SCHEMAS["state"]).collect())
    assert back == sorted(repr(tuple(r)) for r in df.collect())
    with pytest.raises(FileExistsError):
        write_report_csv(df, path)


def fingerprint(df):
    return tuple(df.agg(*fingerprint_columns(df)).first())


def test_fingerprint_tells_nulls_and_columns_apart(spark, scratch):
    schema = "a string, b string, t array<string>"
    versions = [("x", None, []), (None, "x", []), ("x", None, None), ("x", None, [None]), ("x", "", [])]
    assert len({fingerprint(spark.createDataFrame([v], schema)) for v in versions}) == len(versions)
    _, written, read, same = checked_snapshot(spark.createDataFrame(versions, schema), f"{scratch}/checked")
    assert (written, read, same) == (5, 5, True)


def test_odd_field_is_no_broken_line(spark, scratch):
    # Made-up lines: the second has text in a number field, the third is cut off.
    write_lines(f"{scratch}/d.json", ['{"id": "a", "score": 1}', '{"id": "b", "score": "many"}', '{"id": "c", "sc'])
    parts = dumps.read_json_with_quarantine(spark, f"{scratch}/d.json", schemas.COMMENTS, f"{scratch}/d")
    assert sorted((r.id, r.score) for r in parts["parsed"].collect()) == [("a", 1), ("b", None)]
    assert [r[0] for r in parts["corrupt"].collect()] == ['{"id": "c", "sc']
    dumps.ingest_json(spark, f"{scratch}/d.json", schemas.COMMENTS, f"{scratch}/copy")
    assert sorted(r.id for r in spark.read.parquet(f"{scratch}/copy").collect()) == ["a", "b"]


def test_snapshot_refuses_overwrite_and_round_trips_arrays(spark, scratch):
    df = spark.createDataFrame([("a", ["x", "y"]), ("a", ["x", "y"]), ("b", [])], "k string, t array<string>")
    path = f"{scratch}/snap"
    write_snapshot(df, path)
    assert fingerprint(spark.read.parquet(path)) == fingerprint(df)
    with pytest.raises(FileExistsError):
        write_snapshot(df, path)
    write_snapshot(df.limit(1), path, overwrite=True)
    assert spark.read.parquet(path).count() == 1
    reordered = spark.createDataFrame([("a", ["y", "x"]), ("a", ["x", "y"]), ("b", [])], "k string, t array<string>")
    assert fingerprint(reordered) != fingerprint(df)
    assert storage.exists(spark, path)


def test_publish_keeps_a_replaced_output(spark, scratch):
    target = f"{scratch}/out"
    storage.publish(spark, lambda tmp: spark.range(3).write.parquet(tmp), target)
    storage.publish(spark, lambda tmp: spark.range(5).write.parquet(tmp), target, overwrite=True)
    assert spark.read.parquet(target).count() == 5
    kept = [n for n in storage.list_names(spark, scratch) if n.startswith("out.replaced-")]
    assert len(kept) == 1 and spark.read.parquet(f"{scratch}/{kept[0]}").count() == 3
    assert not [n for n in storage.list_names(spark, scratch) if ".inprogress-" in n]
