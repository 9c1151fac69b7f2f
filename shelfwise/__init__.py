"""shelfwise: enrichment of retail product catalogues as Spark jobs.

Catalogue lines delivered by retailers arrive with gaps: placeholder names,
missing brands, pack sizes buried in the product name, category codes that
are unknown or missing.  The package fills those gaps with composable
``DataFrame -> DataFrame`` operators and reports each column's completeness
before and after:

* ``functions``  -- column expressions (text folding, title case, barcode keys,
  pack-size parsing, URL normalisation, emptiness tests);
* ``sources``    -- readers of the catalogue tables and decoders of stored
  product-database, web-search and crawled-page responses;
* ``operators``  -- table-level stages (header mapping, category decoding,
  product lookup, pack-size fill, brand extraction, web fill, classifiers,
  completeness reports);
* ``plans``      -- whole jobs that read the tables of a folder and compose
  the operators, one function per job;
* ``streaming``  -- the same row-local stages applied to catalogue files as
  they arrive.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
