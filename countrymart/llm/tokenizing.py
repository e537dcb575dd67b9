"""Turning texts into token ids inside a task."""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from countrymart.llm.batches import EncodedWords, sizes_to_offsets, slice_by_text_bytes

# Texts made up to show whether a tokenizer looks beyond a word or keeps white space.
_PROBE_TEXTS = (
    " it 's  A\tcat's 12 3, ! ?\n\nNew York\r\ne \u0301x\x0b\x0cthe end ",
    "of the",
)

# Splitting and encoding take many times the memory of their input, so both go in small steps.
_BYTES_PER_BATCH = 2 << 20
_STRINGS_PER_CALL = 2_000

_MAX_PARTS = 256


class Encoder:
    """Gives the ids of a ``tokenizers`` definition, without added special tokens, padding or truncation.

    If the tokenizer drops white space and treats each word alone, a word is encoded once and its ids are
    reused. Up to ``cached_words`` words are remembered; the frequent ones are met first and so stay.
    """

    def __init__(self, definition: str, cached_words: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cached_words = cached_words
        self._known = pa.table(self._with_ids(pa.array([], pa.large_string())))
        probes = pa.array(_PROBE_TEXTS)
        self._by_word = all(
            map(
                np.array_equal, self._encode_whole(probes), self._encode_by_word(probes)
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` in one array, and the offsets between texts. A null text has none."""
        encode_step = self._encode_by_word if self._by_word else self._encode_whole
        sizes = [np.empty(0, np.int64)]
        ids = [np.empty(0, np.uint32)]
        for span in slice_by_text_bytes(texts, _BYTES_PER_BATCH):
            found, offsets = encode_step(texts[span])
            sizes.append(np.diff(offsets))
            ids.append(found)
            # Arrow's pool keeps freed pages, of which NumPy and the tokenizer can use none.
            pa.default_memory_pool().release_unused()
        return np.concatenate(ids), sizes_to_offsets(np.concatenate(sizes))

    def _encode_each(self, strings: pa.Array) -> pa.LargeListArray:
        sizes = [np.empty(0, np.int64)]
        ids = [np.empty(0, np.uint32)]
        for start in range(0, len(strings), _STRINGS_PER_CALL):
            some = (
                strings[start : start + _STRINGS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            lists = [
                found.ids
                for found in self._tokenizer.encode_batch_fast(
                    some, add_special_tokens=False
                )
            ]
            sizes.append(np.fromiter(map(len, lists), np.int64))
            ids.append(np.fromiter(chain.from_iterable(lists), np.uint32))
        return pa.LargeListArray.from_arrays(
            sizes_to_offsets(np.concatenate(sizes)), np.concatenate(ids)
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lists = self._encode_each(texts.fill_null(""))
        return lists.values.to_numpy(), lists.offsets.to_numpy()

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = EncodedWords.split(texts)
        vocabulary = words.vocabulary.cast(pa.large_string())
        # Arrow builds a hash table of the second argument, which is by far the smaller this way round.
        places = pc.index_in(self._known["word"], vocabulary)
        found = places.drop_null().to_numpy()
        missing = np.delete(np.arange(len(vocabulary)), found)
        new = self._with_ids(vocabulary.take(missing))
        ids = pa.concat_arrays(
            [*self._known["ids"].filter(places.is_valid()).chunks, new["ids"]]
        )
        self._remember(new)
        in_order = ids.take(np.concatenate((found, missing)).argsort()).take(
            words.codes
        )
        return in_order.values.to_numpy(), in_order.offsets.to_numpy()[words.offsets]

    def _with_ids(self, words: pa.Array) -> pa.RecordBatch:
        return pa.record_batch({"word": words, "ids": self._encode_each(words)})

    def _remember(self, new: pa.RecordBatch) -> None:
        """Add words while there is room. They become a part of their own, so the known ones are seldom copied."""
        if len(fitting := new[: self._cached_words - len(self._known)]):
            self._known = pa.Table.from_batches([*self._known.to_batches(), fitting])
            if self._known["word"].num_chunks > _MAX_PARTS:
                self._known = self._known.combine_chunks()
