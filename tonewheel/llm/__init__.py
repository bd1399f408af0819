"""Operators that turn raw documents into training data for language models.

| Module | What it does |
| --- | --- |
| ``quality`` | Filters out low-quality documents with a rule cascade, cheapest rejections first |
| ``jaccard`` | Clusters near-duplicate documents by the Jaccard similarity of their word shingles |
| ``repeats`` | Removes long duplicate byte substrings |
| ``periodic`` | Detects and collapses consecutive repetitions within a text |
| ``spelling`` | Groups rare spellings under frequent words at edit distance one |
| ``embeddings`` | Clusters vectors by cosine similarity |
| ``vector_index`` | Runs maximum inner product search |
| ``toxicity`` | Scores toxicity, including obfuscated spellings |
| ``personal_data`` | Detects and redacts contact details, identifiers and secrets |
| ``licenses`` | Detects licence notices |
| ``mixing`` | Samples documents to match target token proportions |
| ``byte_pairs`` | Encodes texts as BPE token ids and decodes them |
| ``warc`` | Reads and writes WARC web archives |
"""
