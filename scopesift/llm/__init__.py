"""Corpus preprocessing for language model training: filtering, deduplication, redaction and packing.

Text operators take a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise:

- null text is treated as empty, and invalid UTF-8 bytes are treated as replacement characters;
- each text is processed in full, without truncation;
- each input row produces its own result, so duplicate rows produce duplicate results and a null doc_id stays null;
- empty input produces empty output;
- extra columns are ignored, regardless of their names. Functions that return the documents themselves pass
  those columns through, and update ``n_chars`` when they modify the text.

The rest of the library doesn't depend on this package.
"""
