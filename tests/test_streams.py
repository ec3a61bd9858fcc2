import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from shopcast.plans import store, streams
from shopcast.streaming import jobs
from tests.frames import assert_same, duck


def _shard(src_dir, dst_dir, name, order, parts, upto):
    """Write the first ``upto`` of ``parts`` ordered shards of a table to ``dst_dir``."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    table = table.take(pc.sort_indices(table, [(order, "ascending")]))
    step = -(-table.num_rows // parts)
    for i in range(upto):
        pq.write_table(table.slice(i * step, step), os.path.join(dst_dir, f"{name}-{i}.parquet"))


def _copy(src_dir, dst_dir, name):
    pq.write_table(pq.read_table(os.path.join(src_dir, f"{name}.parquet")),
                   os.path.join(dst_dir, f"{name}.parquet"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,table,order,statics,sql,key", [
    (streams.stock_ledger_stream, "stock_movements", "movement_id", ["store_products"],
     streams.STOCK_LEDGER_STREAM_SQL, ["product_id"]),
    (streams.status_trend_stream, "store_orders", "created_at", [],
     store.STATUS_TREND_SQL, ["date", "status"]),
    (streams.demand_stream, "invoice_lines", "loaded_at", [],
     streams.DEMAND_STREAM_SQL, ["stock_code", "day"]),
], ids=["stock_ledger_stream", "status_trend_stream", "demand_stream"])
def test_stream_equals_batch_across_restart(spark, data_root, folder, job, table, order, statics,
                                            sql, key, scratch):
    src = f"{data_root}/{folder}"
    data = f"{scratch}/data"
    os.makedirs(data)
    for name in statics:
        _copy(src, data, name)
    work = f"{scratch}/work"
    _shard(src, data, table, order, 3, 1)
    job(spark, data, out=work).count()
    _shard(src, data, table, order, 3, 3)
    first = job(spark, data, out=work)
    assert_same(first, duck(src), sql, key=key)
    # A restart with nothing new changes nothing.
    assert_same(job(spark, data, out=work), duck(src), sql, key=key)


@pytest.mark.parametrize("job,table,order,statics,sql,key", [
    (streams.stock_ledger_stream, "stock_movements", "movement_id", ["store_products"],
     streams.STOCK_LEDGER_STREAM_SQL, ["product_id"]),
    (streams.demand_stream, "invoice_lines", "loaded_at", [],
     streams.DEMAND_STREAM_SQL, ["stock_code", "day"]),
], ids=["stock_ledger_stream", "demand_stream"])
def test_stream_over_several_micro_batches(spark, sf001, job, table, order, statics, sql, key,
                                          scratch):
    data = f"{scratch}/data"
    os.makedirs(data)
    for name in statics:
        _copy(sf001, data, name)
    _shard(sf001, data, table, order, 4, 4)
    got = job(spark, data, out=f"{scratch}/work", max_files=1)
    assert len(os.listdir(f"{scratch}/work/{job.__name__}/updates")) >= 4
    assert_same(got, duck(sf001), sql, key=key)


def test_snapshots_keep_the_current_table_whole(spark, sf001, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "SNAPSHOT_EVERY", 2)
    data = f"{scratch}/data"
    os.makedirs(data)
    _copy(sf001, data, "store_products")
    work = f"{scratch}/work"
    for upto in range(1, 6):
        _shard(sf001, data, "stock_movements", "movement_id", 5, upto)
        got = streams.stock_ledger_stream(spark, data, out=work, max_files=1)
    assert len(os.listdir(f"{work}/stock_ledger_stream/snapshots")) >= 2
    assert_same(got, duck(sf001), streams.STOCK_LEDGER_STREAM_SQL, key=["product_id"])
