"""The study's jobs: preparation of the analysis tables and the reports built on them."""
