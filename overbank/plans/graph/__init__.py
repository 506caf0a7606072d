"""Jobs for the patch graph, where nodes are patches and edges connect neighbours."""
