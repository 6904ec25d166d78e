-- The default high-risk terms.
SELECT unnest([
    'ACETAMINOPHEN', 'ASPIRIN', 'DICLOFENAC', 'DIGOXIN', 'FENTANYL', 'FUROSEMIDE', 'HYDROCODONE',
    'IBUPROFEN', 'LENALIDOMIDE', 'METOCLOPRAMIDE', 'MORPHINE', 'OXYCODONE', 'TRAMADOL', 'WARFARIN'
]) AS term
