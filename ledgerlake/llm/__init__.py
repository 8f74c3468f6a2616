"""Training-data preparation for language models: quality rules, near-duplicate removal,
token counts, packing, sharding and main-text extraction over tables of documents."""
