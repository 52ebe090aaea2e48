-- uses: full_plan
SELECT row_seq, master_seq, vendor_number, no_supplier FROM full_plan WHERE kept
