"""Graph algorithms that traverse citation paths of arbitrary length."""
