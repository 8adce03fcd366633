-- uses: company_display_names
SELECT societyId, upper(replace(societyName, 'ß', 'ss')) AS societyName FROM company_display_names
