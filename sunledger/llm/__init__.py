"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer `doc_id` and a `text` column. Unless documented otherwise, an operator reads
only the columns it specifies, so extra columns may have any name, and empty input produces empty output.
Words are delimited by ASCII spaces, tabs and line breaks.
"""

from sunledger.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
