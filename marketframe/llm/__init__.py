"""Text corpus preprocessing for LLM training: extraction, filtering, deduplication, mixing and packing.

The rest of the library does not depend on this subpackage. It additionally requires ``tokenizers`` and ``xxhash``.
"""
