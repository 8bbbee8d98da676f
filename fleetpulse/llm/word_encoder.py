"""Text encoding with a ``tokenizers`` tokenizer, using a cache to avoid re-encoding words."""

from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fleetpulse.llm.batches import concatenate_by_text, split_words, to_python_strings

_CACHE_BYTES = 48 << 20
_ENCODE_BATCH_SIZE = 4096

# A tokenizer that discards whitespace gives the same IDs for this text whole or word by word.
_PROBE_TEXT = " It's  a test,\tof 12 3\n\nwhite\r\nspace\x0b:\x0cyes . "

# A plain word is Latin letters plus optional trailing punctuation. A tokenizer that ignores case
# and splits off punctuation pre-tokenizes the probe words the same way after _normalize_words.
_PUNCTUATION = "!#$%&*,.:;?"
_PLAIN_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{_PUNCTUATION}]*$"
_PLAIN_PROBE_WORDS = [
    f"{stem}{suffix}"
    for stem in ("Word", "CAFÉ", "straße")
    for suffix in (*_PUNCTUATION, _PUNCTUATION)
]


class WordEncoder:
    """Caching encoder that matches the tokenizer's output with ``add_special_tokens=False``.

    Special token strings are treated as ordinary text, so documents cannot inject special tokens.
    If the tokenizer discards whitespace, texts are encoded word by word through a bounded cache,
    where "Word," and "word." share an entry if the tokenizer also ignores case and splits off
    punctuation. With any other tokenizer, texts are encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = self._run([_PROBE_TEXT]).values.equals(
            self._run(_PROBE_TEXT.split()).values
        )
        normalized = to_python_strings(_normalize_words(pa.array(_PLAIN_PROBE_WORDS)))
        self._by_stem = self._pieces(" ".join(_PLAIN_PROBE_WORDS)) == self._pieces(
            " ".join(normalized)
        )
        self._words, self._ids = pa.array([], pa.string()), self._run([])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs for each text. Null text produces no tokens."""
        if not self._by_word:
            return self._run(to_python_strings(texts))
        vocabulary, codes, offsets = split_words(texts.cast(pa.string()))
        parts = split_words(
            _normalize_words(vocabulary) if self._by_stem else vocabulary
        )
        ids_by_word = concatenate_by_text(
            self._ids_of(parts.vocabulary), parts.codes, parts.offsets
        )
        return concatenate_by_text(ids_by_word, codes, offsets)

    def _pieces(self, text: str) -> list[str]:
        """Normalize and pre-tokenize the text, returning the input to the tokenizer's model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _ids_of(self, vocabulary: pa.Array) -> pa.ListArray:
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        hits = np.flatnonzero(vocab_indices >= 0)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = vocabulary.take(misses)
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays(
            [self._ids, self._run(to_python_strings(new_words))]
        )
        token_ids = self._ids.take(cache_indices)
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._words, self._ids = vocabulary, token_ids
        return token_ids

    def _run(self, texts: list[str]) -> pa.ListArray:
        token_ids, offsets = array("I"), [0]
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = texts[start : start + _ENCODE_BATCH_SIZE]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                token_ids.fromlist(encoding.ids)
                offsets.append(len(token_ids))
        return pa.ListArray.from_arrays(offsets, np.array(token_ids, np.uint32))


def _normalize_words(words: pa.Array) -> pa.Array:
    """ASCII-lowercase each plain word and insert a space before its trailing punctuation.

    Other words are unchanged.
    """
    lowercased = pc.ascii_lower(words)
    normalized = pc.replace_substring_regex(lowercased, f"[{_PUNCTUATION}]+$", r" \0")
    return pc.if_else(
        pc.match_substring_regex(words, _PLAIN_WORD_PATTERN), normalized, words
    )
