"""Text corpus preprocessing for language model training.

| module | purpose |
| --- | --- |
| `warc` | write web archives and read corrupt ones |
| `page_diff` | extract the main text of web pages |
| `language` | identify languages |
| `secret_scan` | detect credentials, including those inside nested encodings |
| `exact_dedup`, `jaccard`, `substring_dedup` | exact, fuzzy and substring deduplication |
| `decontamination` | detect benchmark items in documents |
| `packing`, `sharding` | pack documents into training sequences and shards |

`queries` applies each module to the tables in a corpus directory. No code outside this package
depends on it.
"""
