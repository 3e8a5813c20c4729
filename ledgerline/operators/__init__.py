"""Stock, crypto, news and portfolio transforms and reports as DataFrame functions."""
