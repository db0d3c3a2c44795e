"""DataFrame -> DataFrame operators over cell tables and the catalog."""
