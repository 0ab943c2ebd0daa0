"""Text and embedding preprocessing for language model training.

Document operators read ``doc_id`` and ``text``; vector operators read ``vec_id`` and
``embedding``. When an operator passes through other input columns, its output columns overwrite
any with the same name.
"""

from hardwood.session import register_pickle_by_value

register_pickle_by_value(__name__)
