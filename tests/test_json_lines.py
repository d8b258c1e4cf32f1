"""Batch files in JSON Lines against the same batches as single documents."""

from __future__ import annotations

import json

from ledgerclean.operators import ingest
from ledgerclean.plans.batches import apply_batches, apply_json_lines, merged_raw
from ledgerclean.plans.sales import raw_tables
from ledgerclean.sources.json_lines import read_json_lines
from ledgerclean.sources.store import SnapshotStore

FILES = "batch_id long, file_name string, received_at timestamp_ntz, full_refresh boolean"


def record(array: str, key: int) -> dict:
    """A made-up record."""
    return {"clientes": {"idClienteOrigen": key, "nombre": f"Ñ \"{key}\"", "otro": [1, {"x": None}]},
            "productos": {"idProductoOrigen": str(key), "precio": 1.005},
            "facturas": {"idFacturaOrigen": key, "numeroFactura": f"F{key}", "idClienteOrigen": 9_000_001,
                         "subtotal": "3.10", "iva": 0, "total": 3.1},
            "detalles": {"idDetalleOrigen": key, "idFacturaOrigen": 9_000_001, "idProductoOrigen": 9_000_001,
                         "cantidad": 2, "precioUnitario": 1, "totalLinea": 2}}[array]


BATCHES = {
    1: {name: [record(name, 9_000_000 + at) for at in range(1, 40)] for name in ingest.BATCH_ARRAYS},
    2: {"clientes": [record("clientes", 9_000_001)], "productos": [record("productos", 9_000_001)] * 2},
    3: {"clientes": [record("clientes", 9_000_050)]},
    4: {},
}


def write(folder, batches: dict[int, list[str]]) -> None:
    for batch, lines in batches.items():
        path = folder / f"batch_id={batch}"
        path.mkdir(parents=True)
        (path / "records.jsonl").write_text("\n".join(lines) + "\n", encoding="utf-8")


def lines_of(batch: dict) -> list[str]:
    return [json.dumps({name: row}) for name, rows in batch.items() for row in rows]


def test_lines_and_documents_do_the_same(spark, tmp_path, tiny_dir):
    write(tmp_path / "files", {batch: lines_of(arrays)[::-1] for batch, arrays in BATCHES.items() if arrays})
    names = [(batch, f"{batch}.json", None, False) for batch in BATCHES]
    files = spark.createDataFrame(names, FILES)
    payloads = spark.createDataFrame(
        [(*row, json.dumps(BATCHES[row[0]])) for row in names], FILES + ", payload string")
    initial = raw_tables(spark, tiny_dir)
    stores = [SnapshotStore(spark, str(tmp_path / name)) for name in ("one", "two")]
    found = [{tuple(row) for row in outcomes.collect()} for outcomes in (
        apply_batches(stores[0], payloads, initial),
        apply_json_lines(stores[1], files, read_json_lines(spark, str(tmp_path / "files")), initial))]
    assert found[0] == found[1]
    assert {row[0]: row[3:5] for row in found[0]} == {
        1: ("loaded", None), 2: ("failed", "constraint"), 3: ("failed", "no_products"), 4: ("failed", "no_products")}
    tables = [[{tuple(row) for row in table.drop("created_at", "updated_at").collect()}
               for table in (raw.customers, raw.products, raw.invoices, raw.lines)]
              for raw in (merged_raw(store, initial) for store in stores)]
    assert tables[0] == tables[1]
    assert stores[1].read_log("ingest_run_log").count() == 1
    assert stores[1].read_log("ingest_error_log").count() == 3


def test_one_bad_line_makes_a_file_invalid(spark, tmp_path, tiny_dir):
    good = lines_of({name: BATCHES[1][name] for name in ("clientes", "productos")})
    bad = {1: "{}x", 2: "[1]", 3: '{"clientes": {"idClienteOrigen": 5}', 4: "", 5: "7"}
    write(tmp_path / "files", {batch: [*good, line, good[0]] for batch, line in bad.items()} | {6: good})
    files = spark.createDataFrame([(batch, "f", None, False) for batch in range(1, 7)], FILES)
    store = SnapshotStore(spark, str(tmp_path / "store"))
    found = apply_json_lines(store, files, read_json_lines(spark, str(tmp_path / "files")), raw_tables(spark, tiny_dir))
    assert {row.batch_id: (row.state, row.error_code, row.customers_read) for row in found.collect()} == {
        **{batch: ("invalid", None, None) for batch in bad}, 6: ("loaded", None, 39)}


def test_a_large_file_is_read_by_several_tasks(spark, tmp_path):
    write(tmp_path, {1: lines_of({"clientes": [record("clientes", key) for key in range(5000)]})})
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        lines = read_json_lines(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() > 3
        assert lines.where("value LIKE '{%}'").count() == 5000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
