"""Operators that prepare a text corpus for training language models: extract, filter, deduplicate, score, tokenize.

Documents are rows with `doc_id` and `text`. Unless documented otherwise, an operator returns one row per input row with
its output columns added; input columns with the same name are overwritten, and the rest pass through unchanged. Null
text is treated as empty, ids may be null or duplicated, and empty input produces empty output.
"""

from viewledger.session import register_pickle_by_value

register_pickle_by_value(__name__)
