import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from tapewick.llm import queries
from tapewick.llm.token_counts import with_token_counts
from tests.llm.corpus import (
    count_rows_by,
    create_df,
    numbered,
    make_edge_case_documents,
    sample,
)

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="no tokenizer files"
)

FRAGMENTS = [
    *"    \n\t  　́▁Σ'.,1aZсé漢🙂",
    *("'s", "the", "<|endoftext|>", "<s>", "\r\n"),
]


def make_reference_counter(name: str):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return path, lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(path)
    return path, lambda text: len(
        tokenizer.encode(text or "", add_special_tokens=False)
    )


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_chunked_token_counts_match_full_text_counts(spark, name):
    rng, (path, count_tokens) = random.Random(0), make_reference_counter(name)
    texts = ("".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(3000))
    rows = numbered(texts) + make_edge_case_documents()
    counts_df = with_token_counts(create_df(spark, rows), path, batch_bytes=4000)
    assert count_rows_by(counts_df, "doc_id", "n_tokens") == Counter(
        (row["doc_id"], count_tokens(row["text"])) for row in rows
    )


def test_skips_chunking_when_tokens_span_words(spark, tmp_path):
    path = str(tmp_path / "one_token.json")
    Tokenizer(models.WordLevel({"?": 0}, unk_token="?")).save(path)
    counts_df = with_token_counts(
        create_df(spark, numbered(["all of this is one token"])), path
    )
    assert counts_df.first().n_tokens == 1


def test_token_lengths_on_sample_data(spark, sample_dir):
    _, count_tokens = make_reference_counter(queries.TOKENIZER_FILE)
    assert sorted(
        map(tuple, queries.token_lengths(spark, sample_dir).collect())
    ) == sorted(
        (row["doc_id"], len(row["text"].encode()), n_tokens, n_tokens > 2048)
        for row in sample(sample_dir)
        for n_tokens in [count_tokens(row["text"])]
    )
