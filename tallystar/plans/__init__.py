"""The sales model: cleaned order lines, the star schema built from them, and its checks and measures."""
