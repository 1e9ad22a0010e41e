"""Query entry points over a folder of tables, and the layer jobs of the lake."""
