-- uses: requisition_records, request_line_records
WITH records AS (
    SELECT 2 AS half, * FROM request_line_records
    UNION ALL BY NAME
    SELECT 1 AS half, * FROM requisition_records
)
SELECT 2 + row_number() OVER (ORDER BY row_seq, master_seq, half) AS record_no,
       coalesce(COLUMNS('^c\d\d$'), '')
FROM records
UNION ALL
SELECT 1, 'Requisition', 'Requisition Title', 'Submit for Approval?', 'Need By Date',
       'Justification', 'Requested By (Email)', 'Requested By (Login)', 'Delivery Location Code',
       'Requisition Type', 'Trial?', 'Urgent', 'Budget', 'Buyer Group', 'Purchasing Organization',
       'PO Type', 'ERP Requisition Number', 'Maintenance Service?',
       '', '', '', '', '', '', '', '', '', '', '', '', '', '', '', '', ''
UNION ALL
SELECT 2, 'Request Line', 'Line Number', 'Catalog Item Number', 'Catalog Item Name',
       'Non-Catalog Item Description', 'Quantity', 'Price', 'Need By Date', 'Transmission Emails',
       'Supplier Name', 'Supplier Number', 'Unit of Measure Code', 'Commodity Name',
       'Contract Name', 'Currency Code', 'Chart of Accounts', 'Account Segment 1',
       'Account Segment 2', 'Account Segment 3 (Reservation)', 'Account Segment 4', 'Payment Terms',
       'Shipping Terms', 'Item Type', 'Permitted Plants', 'GL Account', 'Valuation Class',
       'Maintenance Order Number', 'Tax Classification', 'Buyer Group', 'Price Per', 'Net Price',
       'Original ERP PR Number', 'Supplier Number (line)', 'Contract Name (line)'
