"""End-to-end jobs that chain the operators: the warehouse run and the catalog export."""
