"""Text corpus preprocessing for language model training: cleaning, search and tokenization.

Nothing else in the library depends on this package. Its operators expect DataFrames with
``doc_id`` and ``text`` columns unless documented otherwise.
"""

from groundshift.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
