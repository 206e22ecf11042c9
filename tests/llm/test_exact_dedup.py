import hashlib
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.texts import corpus, table
from tidemark.llm.exact_dedup import exact_duplicates


def expected(rows):
    """Result rows by plain grouping of whole normalised texts; rows are ``(doc_id, text, ...)``."""
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    out = Counter()
    for text, ids in groups.items():
        ids.sort(key=lambda i: (i is None, i))
        sha = hashlib.sha256(text.encode()).hexdigest()
        out.update((i, ids[0], len(ids), at == 0, sha) for at, i in enumerate(ids))
    return out


def odd_rows():
    rows = corpus()
    return [*rows, rows[3], rows[3], (None, rows[5][1], None), (None, None, None), (None, "alone", None), (-4, rows[9][1] + "\n", None), (900, "long " * 200_000, None), (901, "long\t" * 200_000, None)]


@pytest.mark.parametrize("digest_bytes", [16, 1])
def test_groups_equal_grouping_by_whole_texts(spark, tmp_path, digest_bytes):
    rows = odd_rows()
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = exact_duplicates(spark, f"{tmp_path}/documents.parquet", digest_bytes=digest_bytes)
    assert Counter(map(tuple, found.collect())) == expected(rows)


def test_later_files_meet_the_state_of_earlier_runs(spark, tmp_path):
    rows, path, folder = odd_rows(), f"{tmp_path}/documents.parquet", f"{tmp_path}/state"
    for part in (rows[::2], rows[1::2]):
        table(spark, part).write.mode("append").parquet(path)
        found = exact_duplicates(spark, path, folder, max_files=2)
    assert Counter(map(tuple, found.collect())) == expected(rows)


def test_a_table_without_rows(spark, tmp_path):
    table(spark, corpus()).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert exact_duplicates(spark, f"{tmp_path}/documents.parquet").count() == 0
