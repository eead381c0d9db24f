"""The columns that the corpus jobs derive from the operators' results."""

import hashlib

from starforge.llm import queries
from starforge.llm.disclosure import entities


def _store(df, folder, name):
    df.write.parquet(f"{folder}/{name}.parquet")


def test_personal_data_columns(spark, tmp_path):
    # The address and the numbers are made up for this test.
    texts = {1: "𝄞 a@b.example or +1 (555) 010-0000, from 10.0.0.1 and c@d.example", 2: None, 3: "nothing"}
    _store(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), tmp_path, "documents")
    for row in queries.personal_data(spark, str(tmp_path)).collect():
        found = entities(texts[row.doc_id] or "")
        shown = ",".join(f"{kind}:{start}:{end}" for kind, start, end in found)
        kinds = [kind for kind, _, _ in found]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone, row.n_term] == [kinds.count(k) for k in ("email", "ip", "card", "phone", "term")]
        assert row.spans == shown and row.base_sha256 == hashlib.sha256(shown.encode()).hexdigest()
