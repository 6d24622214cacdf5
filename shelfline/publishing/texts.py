"""Fixed texts of the publishing step: prompt, chat request, fallback paragraph and defaults."""

# First line of every description-writing prompt.
PROMPT_INSTRUCTION = (
    "Write a search-friendly product description of 150 to 200 words. Use relevant keywords "
    "naturally, stress benefits and features, keep a persuasive tone and end with a call to action."
)
# Fewest and most words that the prompt asks for.
PROMPT_WORDS = (150, 200)
# Defaults for null fields inside the prompt.
PROMPT_DEFAULTS = {"title": "Unknown Product", "product_type": "General",
                   "vendor": "Unknown Vendor", "features": "N/A"}

# System message of the chat request and its sampling settings.
SYSTEM_MESSAGE = "You write search-friendly e-commerce product descriptions."
DEFAULT_MODEL = "writer-large-2"
MAX_TOKENS = 300
TEMPERATURE = 0.7

# Fallback paragraph used when no model returns text; {title} and {vendor} are filled in.
TEMPLATE_BEFORE_TITLE = "Meet the "
TEMPLATE_BETWEEN = " from "
TEMPLATE_AFTER_VENDOR = ": a well-made, dependable choice that gives real value every day. Order yours today."
TEMPLATE_DEFAULTS = {"title": "product", "vendor": "our trusted vendor"}

# Defaults for null fields of a storefront listing.
LISTING_DEFAULTS = {"title": "Untitled Product", "vendor": "Default Vendor",
                    "product_type": "General", "tags": ""}
