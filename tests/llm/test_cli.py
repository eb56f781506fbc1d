import pyarrow as pa
import pyarrow.parquet as pq

from eventlens.llm.__main__ import main
from tests.support import collect_sorted


def test_saves_query_result_as_parquet(spark, tmp_path):
    pq.write_table(
        pa.table({"doc_id": [1], "text": ["MIT License"]}),
        tmp_path / "documents.parquet",
    )

    main(f"license_notices --data {tmp_path} --save {tmp_path}/saved".split())

    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/saved").select("doc_id", "labels")
    ) == [(1, "mit")]
