"""Text corpus preparation for LLM training: filtering, deduplication, redaction, tokenization and sharding.

Documents are rows with a `doc_id` and a `text`. Unless an operator says otherwise, null text is treated as empty,
ids may be null or duplicated, each input row produces one output row, and empty input produces empty output. Other
columns pass through, except that an output column replaces an input column of the same name.
"""

from ratelake.session import register_module_by_value

register_module_by_value(__name__)
