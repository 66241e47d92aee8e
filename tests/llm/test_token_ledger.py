"""Token totals after inserts, revisions, deletions and repeated batches."""

import os

from tokenizers import Tokenizer

from barlytics.llm.token_ledger import TokenLedger
from barlytics.session import run_folder

SCHEMA = "doc_id long, text string, lang string, source string, tokens string"


def recount(rows):
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    out = {}
    for _, text, lang, source, _ in rows:
        docs, tokens = out.get((source, lang), (0, 0))
        out[source, lang] = (docs + 1, tokens + len(whole.encode(text or "", add_special_tokens=False).ids))
    return out


def totals(ledger):
    return {(r.source, r.lang): (r.docs, r.tokens) for r in ledger.totals().collect()}


def test_changes_keep_totals_equal_to_a_recount(spark):
    ledger = TokenLedger.create(spark, run_folder(spark, "ledger-test"))
    assert totals(ledger) == {}
    first = [(1, "one two three", "en", "a", "x"), (2, None, "en", "a", "x"), (3, "drei", "de", None, "x"), (None, "no id", "en", "a", "x")]
    assert ledger.commit("b1", spark.createDataFrame(first, SCHEMA))
    assert totals(ledger) == recount(first)
    assert not ledger.commit("b1", spark.createDataFrame(first, SCHEMA))
    assert totals(ledger) == recount(first)
    revised = [(1, "one two three four five", "en", "b", "x"), (4, "new text", "en", "a", "x"), (4, "new text", "en", "a", "x")]
    assert ledger.commit("b2", spark.createDataFrame(revised, SCHEMA), spark.createDataFrame([(3,), (99,)], "doc_id long"))
    assert totals(ledger) == recount([first[1], first[3], revised[0], revised[1]])
    assert ledger.commit("b3", deletes=spark.createDataFrame([(1,), (1,)], "doc_id long"))
    assert totals(ledger) == recount([first[1], first[3], revised[1]])
