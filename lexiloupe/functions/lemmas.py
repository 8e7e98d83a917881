"""Lemma lookups on Arrow batches using small lexicons, without exploding documents into rows."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lookup_lemmas(forms: pa.Array, lexicon: pa.RecordBatch) -> pa.Array:
    """Return the lemma of each form, or null if the form is not in the lexicon."""
    return lexicon["lemma"].take(pc.index_in(forms, lexicon["form"]))


def join_words(words: pa.Array, word_counts: np.ndarray) -> pa.Array:
    """Split `words` into consecutive groups sized by `word_counts` and join each with spaces."""
    word_lists = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(word_counts)).astype(np.int32), words
    )
    return pc.binary_join(word_lists, pa.scalar(" ", words.type))


def lemmatize_texts(documents: pa.ListArray, lexicon: pa.RecordBatch) -> pa.Array:
    """Convert each token list to space-separated lemmas, leaving unknown tokens unchanged."""
    forms = documents.flatten()
    lemmas = pc.coalesce(lookup_lemmas(forms, lexicon), forms)
    return join_words(lemmas, documents.value_lengths().to_numpy())
