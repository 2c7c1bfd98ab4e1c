"""The token-counting fast path, BPE automaton and rank encoder match the tokenizer libraries."""

import random
from functools import cache
from hashlib import sha256
from itertools import accumulate, product

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from reviewlens.llm import jobs, tokenizer_files
from reviewlens.llm.bpe_automaton import (
    NO_TRANSITION,
    START_STATE,
    AutomatonTokenizer,
    TokenAutomaton,
    decode_ids,
    encode_texts,
)
from reviewlens.llm.packing import RankTokenizer
from reviewlens.llm.token_counts import token_counter
from reviewlens.llm.tokenizer_files import WordTokenizer, resolve_tokenizer_path
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    read_table_rows,
)
from tests.support import assert_same_rows, create_df

BYTE_BPE = jobs.PACKING_TOKENIZER
WORD_BPE = jobs.ENCODING_TOKENIZER
PIECE_BPE = jobs.COUNTING_TOKENIZER

_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r",
    "\t",
    "\x1c",
    "\xa0",
    "'s",
    "The",
    "aa",
    "7",
    "<|endoftext|>",
]
TEXTS = strategies.lists(
    strategies.sampled_from(_FRAGMENTS) | strategies.text(max_size=4), max_size=12
).map("".join)


@cache
def loaded(kind, name):
    return kind(str(resolve_tokenizer_path(name)))


def library_ids(name: str, text: str | None) -> list[int]:
    if name == PIECE_BPE:
        return loaded(SentencePieceProcessor, name).encode(text or "")
    return (
        loaded(Tokenizer.from_file, name)
        .encode(text or "", add_special_tokens=False)
        .ids
    )


def reference_bpe(word: str, merges: list[tuple[str, str]]) -> list[str]:
    """Tokenize ``word`` with naive byte-pair encoding, applying each merge in order from left to right."""
    tokens = list(word)
    for left, right in merges:
        for pos in range(len(word)):
            if tokens[pos : pos + 2] == [left, right]:
                tokens[pos : pos + 2] = [left + right]
    return tokens


@pytest.mark.parametrize("seed", range(25))
def test_automaton_encoding_and_acceptance_match_reference_bpe(seed):
    rng = random.Random(seed)
    vocabulary = ["a", "b"]
    merges = []
    while len(merges) < 8:
        if (
            "".join(pair := (rng.choice(vocabulary), rng.choice(vocabulary)))
            not in vocabulary
        ):
            merges.append(pair)
            vocabulary.append("".join(pair))
    automaton = TokenAutomaton(
        {token: token_id for token_id, token in enumerate(vocabulary)}, merges
    )
    words = [
        "".join(letters)
        for size in range(1, 9)
        for letters in product("ab", repeat=size)
    ]
    actual = [
        [vocabulary[token_id] for token_id in ids]
        for ids in automaton.encode(words).to_pylist()
    ]
    assert actual == [reference_bpe(word, merges) for word in words]
    for ids in product(range(len(vocabulary)), repeat=3):
        tokens = [vocabulary[token_id] for token_id in ids]
        states = accumulate(ids, automaton.step, initial=START_STATE)
        assert (NO_TRANSITION not in states) == (
            reference_bpe("".join(tokens), merges) == tokens
        )


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@given(text=TEXTS)
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
def test_encoding_and_decoding_match_library(name, text):
    ids = library_ids(name, text)
    automaton = loaded(AutomatonTokenizer, name)
    for tokenizer in (automaton, loaded(RankTokenizer, name)):
        assert tokenizer.encode(pa.array([text])).to_pylist() == [ids]
    decoded = automaton.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded == [automaton.library.decode(ids, skip_special_tokens=False)]


def test_word_cache_eviction_does_not_affect_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizer_files, "REMEMBERED_BYTES", 60)
    texts = pa.array(EDGE_CASE_TEXTS[1:13] * 2)
    tokenizer = WordTokenizer(resolve_tokenizer_path(BYTE_BPE))
    for start in range(0, len(texts), 2):
        batch = texts[start : start + 2]
        assert tokenizer.encode(batch).to_pylist() == [
            library_ids(BYTE_BPE, text) for text in batch.to_pylist()
        ]


def test_rank_encoding_is_used_only_for_compatible_tokenizers():
    assert (
        loaded(RankTokenizer, BYTE_BPE).by_rank
        and not loaded(RankTokenizer, WORD_BPE).by_rank
    )
    text = " ".join(
        f"a{chr(code)}'s 1{chr(code)}'s"
        for code in range(0, 0x20000, 7)
        if not 0xD800 <= code < 0xE000
    )
    assert loaded(RankTokenizer, BYTE_BPE).encode(pa.array([text])).to_pylist() == [
        library_ids(BYTE_BPE, text)
    ]


def test_encodes_long_run_of_newlines():
    assert (
        len(loaded(RankTokenizer, BYTE_BPE).encode(pa.array(["\n" * 1_100_000]))[0])
        == 550_000
    )


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE, PIECE_BPE])
@given(text=TEXTS | strategies.sampled_from(EDGE_CASE_TEXTS[1:-1]))
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
def test_token_counts_match_library(name, text):
    assert loaded(token_counter, name).count(text) == len(library_ids(name, text))


def test_fast_path_applies_only_to_verified_single_tokens(tmp_path):
    # "abc" is in this synthetic vocabulary but is unreachable because the (b, c) merge takes priority.
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(BYTE_BPE)))
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer.model = models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")])
    tokenizer.save(str(tmp_path / "tiny.json"))
    counter = token_counter(tmp_path / "tiny.json")
    assert (counter.count("ab"), counter.count("abc")) == (1, 2)
    assert counter._lengths == {"abc": 2}


def test_rejects_tokenizer_with_tokens_spanning_words(tmp_path):
    Tokenizer(models.BPE({"e": 0, " ": 1, "e ": 2}, [("e", " ")])).save(
        str(tmp_path / "spanning.json")
    )
    with pytest.raises(ValueError, match="more than one word"):
        WordTokenizer(tmp_path / "spanning.json")


@pytest.mark.parametrize("folder", ["odd_corpus", "small_dir"])
def test_tokenization_jobs_match_libraries(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    counts = []
    digests = []
    for doc_id, text in read_table_rows(data_dir, "documents"):
        n_tokens = len(library_ids(PIECE_BPE, text))
        ids = library_ids(WORD_BPE, text)
        decoded = loaded(Tokenizer.from_file, WORD_BPE).decode(
            ids, skip_special_tokens=False
        )
        hash_inputs = " ".join(map(str, ids)), decoded
        counts.append((doc_id, len((text or "").encode()), n_tokens, n_tokens > 4096))
        digests.append(
            (
                doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert_same_rows(jobs.token_counts(spark, data_dir), counts)
    assert_same_rows(jobs.token_round_trip(spark, data_dir), digests)


def test_byte_level_decoding_restores_text_and_skips_invalid_ids(spark):
    tokenizer = loaded(AutomatonTokenizer, BYTE_BPE)
    encoded = encode_texts(
        create_df(spark, EDGE_CASE_DOCUMENTS, DOCUMENT_SCHEMA), tokenizer
    )
    partial_char_ids = library_ids(BYTE_BPE, "😍")[:1]
    invalid = create_df(
        spark,
        [(90, None), (91, [64, None, -1, 10**6, 65]), (92, partial_char_ids)],
        encoded.schema,
    )
    expected = [(doc_id, text or "") for doc_id, text in EDGE_CASE_DOCUMENTS]
    expected += [(90, ""), (91, "ab"), (92, "\N{REPLACEMENT CHARACTER}")]
    assert_same_rows(decode_ids(encoded.union(invalid), tokenizer), expected)
