"""Reports on sales, customers, shipping and products.

Reports that sum amounts take ``lines``, the deduplicated output of ``plans.silver.get_current_lines``, so a corrected
line is counted once. Reports that count distinct orders or customers take the stored ``silver`` table directly.
"""
