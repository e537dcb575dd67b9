"""Business defaults. Jobs take each of them as a parameter or as a lookup table."""

# Earlier years are historical. The time dimension always includes this year.
CURRENT_YEAR = 2025

# First and last year of the climate report and its heatmap.
REPORT_YEARS = (2020, 2025)

# GDP is delivered and stored in millions of US dollars.
GDP_UNIT_USD = 1_000_000

# Fill value for a missing survey category.
MISSING_CATEGORY = "None"

# Seed countries added when missing from the GDP source, as canonical name -> country code.
SEED_COUNTRIES = {"kosovo": "XKX"}

# Fallback region for countries with no region mapping.
DEFAULT_REGION = "Antarctica"

# Maps common country names to the canonical names used in population statistics.
ALIASES = {
    "bahamas": "bahamas, the",
    "brunei": "brunei darussalam",
    "cape verde": "cabo verde",
    "democratic republic of the congo": "congo, dem. rep.",
    "republic of the congo": "congo, rep.",
    "ivory coast": "cote d'ivoire",
    "czech republic": "czechia",
    "egypt": "egypt, arab rep.",
    "gambia": "gambia, the",
    "hong kong": "hong kong sar, china",
    "hong kong (china)": "hong kong sar, china",
    "iran": "iran, islamic rep.",
    "south korea": "korea, rep.",
    "kosovo (disputed territory)": "kosovo",
    "kyrgyzstan": "kyrgyz republic",
    "laos": "lao pdr",
    "macau": "macao sar, china",
    "macao": "macao sar, china",
    "macao (china)": "macao sar, china",
    "micronesia": "micronesia, fed. sts.",
    "federated states of micronesia": "micronesia, fed. sts.",
    "puerto rico": "puerto rico (us)",
    "russia": "russian federation",
    "são tomé and príncipe": "sao tome and principe",
    "slovakia": "slovak republic",
    "saint kitts and nevis": "st. kitts and nevis",
    "saint lucia": "st. lucia",
    "saint vincent and the grenadines": "st. vincent and the grenadines",
    "syria": "syrian arab republic",
    "turkey": "turkiye",
    "venezuela": "venezuela, rb",
    "vietnam": "viet nam",
    "yemen": "yemen, rep.",
}

# Maps each world region to the display names of its countries.
REGIONS = {
    "Africa": (
        "Algeria",
        "Angola",
        "Benin",
        "Botswana",
        "Burkina Faso",
        "Burundi",
        "Cabo Verde",
        "Cameroon",
        "Central African Republic",
        "Chad",
        "Comoros",
        "Congo, Dem. Rep.",
        "Congo, Rep.",
        "Cote D'Ivoire",
        "Djibouti",
        "Egypt, Arab Rep.",
        "Equatorial Guinea",
        "Eritrea",
        "Eswatini",
        "Ethiopia",
        "Gabon",
        "Gambia, The",
        "Ghana",
        "Guinea",
        "Guinea-Bissau",
        "Kenya",
        "Lesotho",
        "Liberia",
        "Libya",
        "Madagascar",
        "Malawi",
        "Mali",
        "Mauritania",
        "Mauritius",
        "Morocco",
        "Mozambique",
        "Namibia",
        "Niger",
        "Nigeria",
        "Rwanda",
        "Sao Tome And Principe",
        "Senegal",
        "Seychelles",
        "Sierra Leone",
        "Somalia",
        "South Africa",
        "South Sudan",
        "Sudan",
        "Tanzania",
        "Togo",
        "Tunisia",
        "Uganda",
        "Zambia",
        "Zimbabwe",
    ),
    "Asia": (
        "Afghanistan",
        "Armenia",
        "Azerbaijan",
        "Bahrain",
        "Bangladesh",
        "Bhutan",
        "Brunei Darussalam",
        "Cambodia",
        "China",
        "Georgia",
        "Hong Kong Sar, China",
        "India",
        "Indonesia",
        "Iran, Islamic Rep.",
        "Iraq",
        "Israel",
        "Japan",
        "Jordan",
        "Kazakhstan",
        "Korea, Rep.",
        "Kuwait",
        "Kyrgyz Republic",
        "Lao Pdr",
        "Lebanon",
        "Malaysia",
        "Maldives",
        "Macao Sar, China",
        "Mongolia",
        "Myanmar",
        "Nepal",
        "Oman",
        "Pakistan",
        "Palestine",
        "Philippines",
        "Qatar",
        "Saudi Arabia",
        "Singapore",
        "Sri Lanka",
        "Syrian Arab Republic",
        "Tajikistan",
        "Taiwan",
        "Thailand",
        "Timor-Leste",
        "Turkmenistan",
        "United Arab Emirates",
        "Uzbekistan",
        "Viet Nam",
        "Yemen, Rep.",
    ),
    "Oceania": (
        "Australia",
        "Fiji",
        "Kiribati",
        "Marshall Islands",
        "Micronesia, Fed. Sts.",
        "Nauru",
        "New Zealand",
        "Palau",
        "Papua New Guinea",
        "Samoa",
        "Solomon Islands",
        "Tonga",
        "Tuvalu",
        "Vanuatu",
    ),
    "Europe": (
        "Albania",
        "Andorra",
        "Austria",
        "Belarus",
        "Belgium",
        "Bosnia And Herzegovina",
        "Bulgaria",
        "Croatia",
        "Cyprus",
        "Czechia",
        "Denmark",
        "Estonia",
        "Finland",
        "France",
        "Germany",
        "Greece",
        "Hungary",
        "Iceland",
        "Ireland",
        "Italy",
        "Kosovo",
        "Latvia",
        "Lithuania",
        "Luxembourg",
        "Malta",
        "Moldova",
        "Monaco",
        "Montenegro",
        "Netherlands",
        "North Macedonia",
        "Norway",
        "Poland",
        "Portugal",
        "Romania",
        "Russian Federation",
        "San Marino",
        "Serbia",
        "Slovak Republic",
        "Slovenia",
        "Spain",
        "Sweden",
        "Switzerland",
        "Turkiye",
        "Ukraine",
        "United Kingdom",
    ),
    "North America": (
        "Antigua And Barbuda",
        "Aruba",
        "Bahamas, The",
        "Barbados",
        "Belize",
        "Canada",
        "Costa Rica",
        "Cuba",
        "Dominica",
        "Dominican Republic",
        "El Salvador",
        "Grenada",
        "Guatemala",
        "Haiti",
        "Honduras",
        "Jamaica",
        "Mexico",
        "Nicaragua",
        "Panama",
        "Puerto Rico (Us)",
        "St. Kitts And Nevis",
        "St. Lucia",
        "St. Vincent And The Grenadines",
        "Trinidad And Tobago",
        "United States",
    ),
    "South America": (
        "Argentina",
        "Bolivia",
        "Brazil",
        "Chile",
        "Colombia",
        "Ecuador",
        "Guyana",
        "Paraguay",
        "Peru",
        "Suriname",
        "Uruguay",
        "Venezuela, Rb",
    ),
}
