"""Operators that prepare text for training language models: extraction, filtering, deduplication, mixing, sharding.

Operators read the columns `doc_id` and `text`, plus `lang` or `source` where needed. An operator that adds columns
overwrites input columns of the same name and preserves all others. Nothing else in the library depends on this
package.
"""
