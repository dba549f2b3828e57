import io

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.serializers import CloudPickleSerializer

from tests.llm.support import EDGE_CASE_TEXTS, RandomTextGenerator, document_table


class TaskPickleChecker(cloudpickle.CloudPickler):
    """Check that no object pickled for a task requires vanehouse on the executors.

    ``vanehouse.llm`` objects and nested functions are allowed because they ship with the task.
    """

    def persistent_id(self, obj):
        module_name = str(getattr(obj, "__module__", None))
        if module_name.startswith("vanehouse") and not module_name.startswith(
            "vanehouse.llm"
        ):
            assert "<locals>" in getattr(obj, "__qualname__", ""), obj


@pytest.fixture(autouse=True)
def executors_lack_the_library(monkeypatch):
    """Fail any test whose tasks work only because the library is on the local Python path."""
    original_dumps = CloudPickleSerializer.dumps

    def checked_dumps(serializer, command):
        TaskPickleChecker(io.BytesIO()).dump(command)
        return original_dumps(serializer, command)

    monkeypatch.setattr(CloudPickleSerializer, "dumps", checked_dumps)


def _write(output_dir, texts, items, labels):
    benchmark_columns = {"item_id": pa.int64(), "text": pa.string()}
    label_columns = {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    pq.write_table(document_table(texts), output_dir / "documents.parquet")
    for name, rows, columns in (
        ("benchmark", items, benchmark_columns),
        ("labels", labels, label_columns),
    ):
        table = pa.Table.from_struct_array(pa.array(rows, pa.struct(columns)))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def corpora(folders, tmp_path_factory):
    """Map corpus names to the directories of the provided, synthetic edge-case and empty tables."""
    text_gen = RandomTextGenerator()
    item = text_gen.text(20)
    footer = text_gen.text(6)
    body = text_gen.text(120)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        item.upper(),
        f"{body} {item}",
        f"{body}\n{footer}",
    ]
    texts += [f"{text_gen.text(30)}\n {footer.upper()}\r\n\n{footer}" for _ in range(3)]
    items = [
        (10, item),
        (9, item),
        (9, item),
        (3, "One!"),
        (4, None),
        (5, "?!"),
        (6, "É İ"),
    ]
    labels = [(0, 0, 0), (1, None, None), (4, 1, 1), (4, 0, 0), (None, 1, 1)]
    labels += [(25, 1, 0), (99, 1, 0)]
    return {
        "sf0.01": folders["sf0.01"],
        "odd": _write(tmp_path_factory.mktemp("odd_corpus"), texts, items, labels),
        "empty": _write(tmp_path_factory.mktemp("empty_corpus"), [], [], []),
    }
